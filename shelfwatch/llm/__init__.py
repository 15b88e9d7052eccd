"""Text-corpus preparation for language-model training, on Spark.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` holds
the functions of ``(spark, data_dir)`` that apply them to the tables of a data
folder.  Nothing outside this package imports it.
"""
