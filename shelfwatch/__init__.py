"""shelfwatch: infer product sales from repeated snapshots of an online catalog.

A crawler stores one snapshot of every product variant per run.  Snapshots are
stacked into a history, and every fall in a variant's stock between two
snapshots is read as a sale, every rise as a restock.  All work is expressed as
Spark DataFrame plans so that it runs unchanged from a laptop to a cluster.

Subpackages:

* ``functions``  column expressions (parsing, money, calendar names)
* ``sources``    table readers, snapshot-file parsing and sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a data folder and return a report
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
