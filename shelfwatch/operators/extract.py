"""Extraction from fetched shop pages: pagination, product cards, product scripts.

The crawler stores every fetched page as a row ``(url, run_at, fetched_at,
html, fetch_error)``.  These operators turn that table into listing edges,
product links, embedded product objects and typed variant rows.  Markup and
the embedded JavaScript are matched with regular expressions evaluated by
Spark, so every page is processed where it is stored and nothing is parsed in
Python.

Patterns use ``(?U)`` so that ``\\s`` and ``\\d`` cover Unicode, and ``(?d)``
so that ``.`` stops only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import (
    clean_price,
    decode_amp,
    normalize_tags,
    parse_flag,
    parse_instant,
    parse_quantity,
    published_date,
    published_time,
    resolve_url,
    tags_array,
    url_origin,
    url_path,
)
from shelfwatch.operators.graph import follow_links

# The rest of a start tag: attributes whose quoted values may hold ``>``.
_TAG_END = r"""(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""

RUN = "run_at"


_ATTRIBUTE = r"""[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?"""


def _attributes(tag: Column) -> Column:
    """All attributes of an HTML start tag as written; quoted values are read whole."""
    return F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 0)


def _attr(attributes: Column, name: str) -> Column:
    """Value of the first attribute called ``name`` (any quoting, any case); null if absent."""
    pattern = rf"""(?is)^{name}(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(.*)))?$"""
    own = F.get(F.filter(attributes, lambda a: a.rlike(pattern)), 0)
    return F.concat(*(F.regexp_extract(own, pattern, group) for group in (1, 2, 3)))


def without_comments(html: Column) -> Column:
    return F.regexp_replace(html, r"(?s)<!--.*?-->", "")


def site_bases(seeds: DataFrame) -> DataFrame:
    """Distinct site roots of the seeds, keyed by origin for joining pages to their site."""
    return seeds.select(url_origin("base_url").alias("_origin"), "base_url").dropDuplicates(["_origin"])


def with_base(pages: DataFrame, seeds: DataFrame, url_col: str = "url") -> DataFrame:
    """Attach the site root that links on each page resolve against.

    A page on a host that no seed names, such as a second domain of the shop,
    takes the first site root.
    """
    first = seeds.select(F.min("base_url")).scalar()
    known = pages.withColumn("_origin", url_origin(url_col)).join(site_bases(seeds), "_origin", "left").drop("_origin")
    return known.withColumn("base_url", F.coalesce("base_url", first)).where(F.col("base_url").isNotNull())


# ---------------------------------------------------------------- listings


def _next_href(html: Column) -> Column:
    """``href`` of the first ``<link rel=next>``."""
    tags = F.regexp_extract_all(without_comments(html), F.lit(r"(?i)<link" + _TAG_END), 0)
    links = F.transform(tags, _attributes)

    def is_next(link: Column) -> Column:
        return F.coalesce(F.array_contains(F.split(F.lower(F.trim(_attr(link, "rel"))), r"\s+"), "next"), F.lit(False))

    return decode_amp(_attr(F.get(F.filter(links, is_next), 0), "href"))


def _cards(html: Column) -> Column:
    """Handle and first link of every product card."""
    texts = F.regexp_extract_all(
        without_comments(html), F.lit(r"(?is)<product-card" + _TAG_END + r".*?</product-card\s*>"), 0
    )

    def card(text: Column) -> Column:
        open_tag = F.regexp_extract(text, r"(?is)^<product-card" + _TAG_END, 0)
        anchors = F.transform(F.regexp_extract_all(text, F.lit(r"(?i)<a" + _TAG_END), 0), _attributes)
        links = F.filter(F.transform(anchors, lambda a: _attr(a, "href")), lambda href: href.isNotNull())
        return F.struct(_attr(_attributes(open_tag), "handle").alias("handle"), decode_amp(F.get(links, 0)).alias("href"))

    return F.transform(texts, card)


def page_facts(pages: DataFrame) -> DataFrame:
    """What the jobs need of each page, without its text.

    One row per page: ``fetched``, ``fetch_error``, ``next_href`` (of its next
    listing page), ``cards`` (handle and link of each product card) and
    ``blocks`` (handle and text of each embedded product object).  Joins use
    these narrow rows, so page text never crosses a shuffle.  Columns that a job
    doesn't select are not computed.  Facts are returned as they are.
    """
    if "html" not in pages.columns:
        return pages
    html = F.col("html")
    blocks = F.transform(
        F.regexp_extract_all(html, F.lit(_BLOCK), 0),
        lambda m: F.struct(F.regexp_extract(m, _BLOCK, 1).alias("handle"), F.regexp_extract(m, _BLOCK, 2).alias("block")),
    )
    return pages.select(
        RUN,
        "url",
        html.isNotNull().alias("fetched"),
        "fetch_error",
        _next_href(html).alias("next_href"),
        _cards(html).alias("cards"),
        blocks.alias("blocks"),
    )


def next_page_link(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Absolute URL of the page each listing names in its first ``<link rel=next>``."""
    # An outer explode keeps the optimizer from reading the page twice, for the link and for a filter on it.
    hrefs = page_facts(pages).select(RUN, "url", F.explode_outer(F.array("next_href")).alias("href"))
    found = with_base(hrefs.where("href is not null and href != ''"), seeds)
    return found.select(RUN, "url", resolve_url(F.col("base_url"), F.col("href")).alias("next_url"))


def crawl_runs(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every (run, seed) pair: each run of a site walks all seeds of that site.

    Runs are joined to seeds on the site origin, so no cross product is formed
    between unrelated sites.
    """
    runs = pages.select(RUN, url_origin("url").alias("_origin")).distinct()
    s = seeds.select("seed_id", "seed_url", url_origin("seed_url").alias("_origin"))
    return runs.join(s, "_origin", "inner").drop("_origin")


def pagination_chain(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Listing pages visited from each seed per run, in order.

    A chain ends at a page that was not fetched (listed, with ``fetched``
    false), at a page without a next link, or before revisiting a page.
    """
    edges = next_page_link(pages, seeds)
    starts = crawl_runs(pages, seeds).select(RUN, F.col("seed_url").alias("url"), "seed_id")
    walked = follow_links(starts, edges, keys=[RUN], node="url", next_node="next_url", seq="page_seq")
    fetched = page_facts(pages).select(RUN, "url", "fetched")
    return (
        walked.join(fetched, [RUN, "url"], "left")
        .select(RUN, "seed_id", "url", F.col("page_seq").cast("int").alias("page_seq"),
                F.coalesce("fetched", F.lit(False)).alias("fetched"))
    )


def product_cards(pages: DataFrame, seeds: DataFrame, chain: DataFrame | None = None) -> DataFrame:
    """Product links on the listing pages each run visits, one row per card.

    A page reached from several seeds counts once.  Cards without a handle or
    without an anchor that has an ``href`` are dropped; links are not
    deduplicated.
    """
    chain = chain if chain is not None else pagination_chain(pages, seeds)
    visited = chain.where("fetched").select(RUN, F.col("url").alias("page_url")).distinct()
    cards = page_facts(pages).select(RUN, F.col("url").alias("page_url"), F.posexplode_outer("cards").alias("pos", "card"))
    named = cards.select(RUN, "page_url", (F.col("pos") + 1).cast("int").alias("card_seq"), "card.*").where(
        "handle != '' and href is not null"
    )
    listed = with_base(named.join(visited, [RUN, "page_url"], "left_semi"), seeds, "page_url")
    return listed.select(
        RUN,
        "page_url",
        "card_seq",
        F.col("handle").alias("Product_Handle"),
        resolve_url(F.col("base_url"), F.col("href")).alias("Product_Link"),
    )


# ---------------------------------------------------------------- product pages

_BLOCK = r"(?s)aco_allProducts\.set\(`([^`]+)`\s*,\s*(\{.*?\})\);"


def product_blocks(pages: DataFrame) -> DataFrame:
    """Embedded product objects of every fetched page, in page order."""
    found = page_facts(pages).select(RUN, "url", F.posexplode_outer("blocks").alias("pos", "found"))
    return found.where("found is not null").select(RUN, "url", (F.col("pos") + 1).cast("int").alias("block_seq"), "found.*")


def _first(block: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; null when there is none."""
    return F.regexp_extract(F.regexp_substr(block, F.lit(pattern)), pattern, group)


_AVAILABLE = r"(?U)availableForSale\s*:\s*(true|false)"
_ID = r"""(?Um)^\s*id\s*:\s*["'](\d{8,})["']"""
_PUBLISHED = r"(?Ud)publishedAt\s*:\s*`(.*?)`"
# One object of the variants list: text, quoted strings and objects one level down.
_OBJECT = r"\{(?:[^{}`]++|`[^`]*+`|\{(?:[^{}`]++|`[^`]*+`)*+\})*+\}"


def _named(part: Column, name: str, value: str) -> Column:
    """Value of the first field called ``name`` in an object's text, quoted or not; null if absent."""
    return _first(part, rf"(?U)\b{name}\s*:\s*`?({value})`?")


def _range_amount(block: Column, bound: str) -> Column:
    """Amount of one bound of the object's price range."""
    prices = _first(block, rf"(?U)\bpriceRange\s*:\s*({_OBJECT})")
    return clean_price(_named(_first(prices, rf"(?U)\b{bound}\s*:\s*(\{{[^{{}}]*\}})"), "amount", r"[\d.,]+"))


def _before_variants(block: Column) -> Column:
    return _first(block, r"(?s)^(.*)\bvariants\s*:")


def _product_fields(block: Column) -> list[Column]:
    published = parse_instant(_first(block, _PUBLISHED))
    tags = normalize_tags(block)
    return [
        parse_flag(_first(block, _AVAILABLE)).alias("Product_Available"),
        _first(block, _ID).try_cast("long").alias("Product_ID"),
        _range_amount(block, "maxVariantPrice").alias("Price_Max"),
        _range_amount(block, "minVariantPrice").alias("Price_Min"),
        published.alias("Published_At"),
        published_date(published).alias("Published_Date"),
        published_time(published).alias("Published_Time"),
        tags.alias("Tags"),
        tags_array(tags).alias("Tags_List"),
        _named(_before_variants(block), "title", r"(?<=`)[^`\n]*(?=`)").alias("Product_Title_HE"),
    ]


def _variants(block: Column) -> Column:
    """The objects of the list after ``variants:``, as text."""
    return F.regexp_extract_all(F.regexp_extract(block, r"(?s)\bvariants\s*:(.*)$", 1), F.lit(_OBJECT), 0)


def _variant_fields(variant: Column) -> list[Column]:
    """Each field is read by its name, so a field that the object lacks is null."""
    return [
        _named(variant, "title", r"(?<=`)[^`]*(?=`)").alias("Variant_Title"),
        parse_flag(_named(variant, "availableForSale", r"\w+")).alias("Variant_Available"),
        parse_quantity(_named(variant, "quantityAvailable", r"-?\d+")).alias("Variant_Qty"),
        clean_price(_named(variant, "amount", r"[\d.,]+")).alias("Variant_Price"),
        _named(variant, "currencyCode", r"\w+").alias("Variant_Currency"),
    ]


def product_attributes(blocks: DataFrame) -> DataFrame:
    """Typed product-level fields of each embedded product object."""
    return blocks.select(RUN, "url", "block_seq", F.col("handle").alias("Product_Handle"), *_product_fields(F.col("block")))


def variant_rows(blocks: DataFrame) -> DataFrame:
    """Typed variant lines of each embedded product object, in block order."""
    listed = blocks.select(
        RUN, "url", "block_seq", F.col("handle").alias("Product_Handle"),
        F.posexplode_outer(_variants(F.col("block"))).alias("pos", "variant"),
    ).where("variant is not null")
    place = (F.col("pos") + 1).cast("int").alias("variant_seq")
    return listed.select(RUN, "url", "block_seq", place, "Product_Handle", *_variant_fields(F.col("variant")))


def typed_product_rows(pages: DataFrame) -> DataFrame:
    """Snapshot fields of every variant line on every fetched page.

    A variant without a readable title, quantity or price gives no row.  As in
    stored snapshots, a product's first variant carries the product's flag.
    """
    b = F.col("block")
    products = product_blocks(pages).select(
        RUN, "url", "block_seq", F.col("handle").alias("Product_Handle"),
        F.explode(F.array(F.struct(*_product_fields(b)))).alias("product"), _variants(b).alias("variants"),
    )
    listed = products.select(
        RUN, "url", "block_seq", "Product_Handle", "product.*", F.posexplode_outer("variants").alias("pos", "variant")
    )
    rows = listed.withColumn("line", F.explode_outer(F.array(F.struct(*_variant_fields(F.col("variant"))))))
    complete = rows.where("line.Variant_Title is not null and line.Variant_Qty is not null and line.Variant_Price is not null")
    flag = F.when(F.col("pos") == 0, F.col("Product_Available")).otherwise(F.col("Variant_Available"))
    return (
        complete.withColumn("variant_seq", F.col("pos") + 1)
        .select("*", "line.*")
        .withColumn("Variant_Available", flag)
        .drop("line", "pos", "variant")
    )


# ---------------------------------------------------------------- crawl outcome


def failed_links(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards whose product page is missing, failed, or holds no product object.

    Repeated links repeat the failure.
    """
    outcome = page_facts(pages).select(
        RUN, F.col("url").alias("Product_Link"), "fetch_error", "fetched", (F.size("blocks") > 0).alias("has_block")
    )
    paired = cards.join(outcome, [RUN, "Product_Link"], "left")
    fetched = F.coalesce("fetched", F.lit(False))
    error = F.when(~fetched, F.col("fetch_error"))
    return paired.where(~fetched | ~F.col("has_block")).select(RUN, "Product_Handle", "Product_Link", error.alias("Error"))


def crawl_fetch_summary(pages: DataFrame) -> DataFrame:
    """Per run: pages fetched, failed, listing and product pages, and product pages
    without a product object, with the fetch time span."""
    path = url_path("url")
    is_product = path.startswith("/products/")
    without_block = F.col("html").isNotNull() & ~F.coalesce(F.col("html").rlike(_BLOCK), F.lit(False))
    return pages.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("html").isNull(), 1)).alias("n_failed"),
        F.count(F.when(path.startswith("/collections/"), 1)).alias("n_listing"),
        F.count(F.when(is_product, 1)).alias("n_product"),
        F.count(F.when(is_product & without_block, 1)).alias("n_product_without_block"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def unlinked_product_pages(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Product pages of a run that no card of that run links to."""
    products = page_facts(pages).select(RUN, "url", "fetched").where(url_path("url").startswith("/products/"))
    links = cards.select(RUN, F.col("Product_Link").alias("url")).distinct()
    return products.join(links, [RUN, "url"], "left_anti").select(RUN, "url", (~F.col("fetched")).alias("failed"))


def missing_products(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Product pages that a run lost since the run before, with the cause.

    A run has a product if a card links it and its page holds a product object.
    Causes, the first that applies: ``page_failed`` (still linked, but not
    fetched; ``Error`` says why), ``no_data`` (still linked, without a product
    object), ``listing_failed`` (not linked, and a chain of listing pages that
    led to it ended at a page that could not be fetched) and ``delisted``.
    """
    facts = page_facts(pages)
    chain = pagination_chain(facts, seeds)
    cards = product_cards(facts, seeds, chain).select(RUN, "page_url", "Product_Link").distinct().checkpoint()
    linked = cards.select(RUN, "Product_Link").distinct().withColumn("linked", F.lit(True))
    outcome = facts.select(RUN, F.col("url").alias("Product_Link"), "fetched", "fetch_error", (F.size("blocks") > 0).alias("has_block"))
    state = linked.join(outcome, [RUN, "Product_Link"], "left").checkpoint()

    # A run a few times a day: the schedule is small.
    runs = facts.select(RUN).distinct().select(RUN, F.lead(RUN).over(Window.orderBy(RUN)).alias("next_run"))
    before = state.where("has_block").select(RUN, "Product_Link").join(runs.where("next_run is not null"), RUN)
    broken = chain.where("not fetched").select(F.col(RUN).alias("next_run"), "seed_id").distinct()
    led_to = cards.join(chain.select(RUN, F.col("url").alias("page_url"), "seed_id"), [RUN, "page_url"]).join(runs, RUN)
    cut_off = led_to.join(broken, ["next_run", "seed_id"]).select("next_run", "Product_Link").distinct()
    now = state.withColumnRenamed(RUN, "next_run")
    lost = (
        before.drop(RUN)
        .join(now, ["next_run", "Product_Link"], "left")
        .where(~F.coalesce("has_block", F.lit(False)))
        .join(cut_off.withColumn("cut_off", F.lit(True)), ["next_run", "Product_Link"], "left")
    )
    cause = (
        F.when(F.col("linked") & ~F.coalesce("fetched", F.lit(False)), "page_failed")
        .when(F.col("linked"), "no_data")
        .when(F.col("cut_off"), "listing_failed")
        .otherwise("delisted")
    )
    return lost.select(
        F.col("next_run").alias(RUN), "Product_Link", cause.alias("cause"),
        F.when(cause == "page_failed", F.col("fetch_error")).alias("Error"),
    )


def catalog_page_changes(attributes: DataFrame, runs: DataFrame) -> DataFrame:
    """Products added, removed or changed (price range or flag) between consecutive runs.

    ``runs`` lists the crawl runs (one row per ``run_at``); the schedule is one
    row per run, so its un-partitioned window stays small.
    """
    keyed = attributes.where(F.col("Product_ID").isNotNull())
    first = keyed.groupBy(RUN, "Product_ID").agg(
        F.min_by(
            F.struct("Price_Max", "Price_Min", "Product_Available"), F.struct("url", "block_seq")
        ).alias("a")
    ).select(RUN, "Product_ID", "a.*")
    runs = runs.select(RUN).distinct()
    rw = Window.orderBy(RUN)
    sched = runs.select(RUN, F.lag(RUN).over(rw).alias("prev_run"), F.lead(RUN).over(rw).alias("next_run"))
    pw = Window.partitionBy("Product_ID").orderBy(RUN)
    cols = ("Price_Max", "Price_Min", "Product_Available")
    own = first.select(
        RUN,
        "Product_ID",
        F.lag(RUN).over(pw).alias("own_prev"),
        F.lead(RUN).over(pw).alias("own_next"),
        *[F.lag(c).over(pw).alias(f"prev_{c}") for c in cols],
        *cols,
    ).join(sched, RUN, "inner")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    consecutive = F.col("own_prev").eqNullSafe(F.col("prev_run")) & F.col("prev_run").isNotNull()
    added = own.where(F.col("prev_run").isNotNull() & ~consecutive).select(RUN, "Product_ID", F.lit("added").alias("change"))
    changed = own.where(consecutive & differs).select(RUN, "Product_ID", F.lit("changed").alias("change"))
    removed = own.where(F.col("next_run").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("next_run"))).select(
        F.col("next_run").alias(RUN), "Product_ID", F.lit("removed").alias("change")
    )
    return added.unionByName(changed).unionByName(removed)
