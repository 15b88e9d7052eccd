"""Page extraction on a small invented shop, plus brute-force checks on real pages."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from shelfwatch.operators import extract as ex
from shelfwatch.plans import crawl
from shelfwatch.schemas import CRAWL_PAGES_SCHEMA, CRAWL_SEEDS_SCHEMA
from shelfwatch.sources.tables import read_crawl_pages

BASE = "https://shop.example"
RUN = dt.datetime(2025, 6, 28, 9, 0)
FETCHED = dt.datetime(2025, 6, 28, 6, 0, tzinfo=dt.timezone.utc)

LISTING_1 = """<html><head><!-- <link rel="next" href="/old"> -->
<link rel="next" href="/all?page=2"></head><body>
<product-card handle="trail-pack"><a href="/products/trail-pack">Pack</a></product-card>
<product-card handle='empty'><span>x</span><a class="c" href='/products/empty'>E</a></product-card>
<product-card class="promo"><a href="/pages/sale">Sale</a></product-card>
</body></html>"""

LISTING_2 = """<html><head><LINK HREF="/all" REL="next"></head><body>
<product-card handle="gone"><a name="x">no link</a><a href="//shop.example/products/gone">G</a></product-card>
<product-card handle="no-anchor"><span>sold out</span></product-card>
<product-card handle="qs"><a href="/products/trail-pack?variant=1&amp;ref=grid">Q</a></product-card>
<product-card handle="home"><a href="">Home</a></product-card>
</body></html>"""

PRODUCT = """<html><body><div class="gallery">several kilobytes of markup</div>
<script>
  aco_allProducts.set(`trail-pack`, {
    availableForSale: true,
    id: "10000001",
    priceRange: { maxVariantPrice: { amount: `1,250.00` }, minVariantPrice: { amount: `99.90` } },
    publishedAt: `2025-06-02T22:30:00Z`,
    tags: ["Packs", "Sale"],
    title: `Trail Pack`,
    variants: [
      { availableForSale: false, quantityAvailable: -2, price: { amount: `99.90`, currencyCode: `ILS` }, title: `Red` },
      { availableForSale: true, quantityAvailable: 4, price: { amount: `1,250.00`, currencyCode: `ILS` }, title: `Blue` }
    ]
  });
</script></body></html>"""


def pages_df(spark, rows):
    full = [(u, RUN, FETCHED, h, e) for u, h, e in rows]
    return spark.createDataFrame(full, CRAWL_PAGES_SCHEMA)


@pytest.fixture(scope="module")
def shop(spark):
    pages = pages_df(
        spark,
        [
            (f"{BASE}/all", LISTING_1, None),
            (f"{BASE}/all?page=2", LISTING_2, None),
            (f"{BASE}/products/trail-pack", PRODUCT, None),
            (f"{BASE}/products/empty", "<html><body>no script here</body></html>", None),
            (f"{BASE}/products/gone", None, "timeout"),
            (f"{BASE}/products/stray", PRODUCT, None),
        ],
    )
    seeds = spark.createDataFrame([(1, f"{BASE}/all", BASE, dt.datetime(2025, 6, 1))], CRAWL_SEEDS_SCHEMA)
    return pages, seeds


def test_next_links_and_chain(shop):
    pages, seeds = shop
    nxt = {r.url: r.next_url for r in ex.next_page_link(pages, seeds).collect()}
    assert nxt == {f"{BASE}/all": f"{BASE}/all?page=2", f"{BASE}/all?page=2": f"{BASE}/all"}
    chain = sorted((r.page_seq, r.url, r.fetched) for r in ex.pagination_chain(pages, seeds).collect())
    assert chain == [(1, f"{BASE}/all", True), (2, f"{BASE}/all?page=2", True)]


def test_cards(shop):
    pages, seeds = shop
    cards = sorted((r.page_url, r.card_seq, r.Product_Handle, r.Product_Link) for r in ex.product_cards(pages, seeds).collect())
    assert cards == [
        (f"{BASE}/all", 1, "trail-pack", f"{BASE}/products/trail-pack"),
        (f"{BASE}/all", 2, "empty", f"{BASE}/products/empty"),
        (f"{BASE}/all?page=2", 1, "gone", f"{BASE}/products/gone"),
        (f"{BASE}/all?page=2", 3, "qs", f"{BASE}/products/trail-pack?variant=1&ref=grid"),
        (f"{BASE}/all?page=2", 4, "home", BASE),
    ]


def test_product_fields(shop):
    pages, _ = shop
    blocks = ex.product_blocks(pages.where(pages.url.endswith("trail-pack")))
    attrs = ex.product_attributes(blocks).collect()
    assert len(attrs) == 1
    a = attrs[0]
    assert (a.Product_ID, a.Product_Available, a.Product_Title_HE) == (10000001, True, "Trail Pack")
    assert (a.Price_Max, a.Price_Min) == (Decimal("1250.00"), Decimal("99.90"))
    assert a.Tags == "Packs, Sale" and a.Tags_List == ["Packs", "Sale"]
    assert a.Published_At == dt.datetime(2025, 6, 2, 22, 30)
    assert (a.Published_Date, a.Published_Time) == (dt.date(2025, 6, 3), "01:30:00")
    variants = sorted((r.variant_seq, r.Variant_Title, r.Variant_Qty, r.Variant_Price, r.Variant_Available)
                      for r in ex.variant_rows(blocks).collect())
    assert variants == [(1, "Red", -2, Decimal("99.90"), False), (2, "Blue", 4, Decimal("1250.00"), True)]


def test_variant_fields_are_read_from_their_own_object(spark):
    # An invented product block: the second variant lacks its quantity, the third its price.
    block = """{ availableForSale: true, title: `Tent`, variants: [
      { title: `A {x} price: 3`, quantityAvailable: 1, availableForSale: false, price: { amount: `5`, currencyCode: `ILS` } },
      { availableForSale: true, price: { amount: `6.50`, currencyCode: `USD` }, title: `B` },
      { availableForSale: false, quantityAvailable: -7, title: `` } ] }"""
    page = f"<script>aco_allProducts.set(`tent`, {block});</script>"
    blocks = ex.product_blocks(pages_df(spark, [(f"{BASE}/products/tent", page, None)]))
    got = [tuple(r)[5:] for r in ex.variant_rows(blocks).orderBy("variant_seq").collect()]
    assert got == [
        ("A {x} price: 3", False, 1, Decimal("5"), "ILS"),
        ("B", True, None, Decimal("6.50"), "USD"),
        ("", False, -7, None, None),
    ]
    assert ex.product_attributes(blocks).first().Product_Title_HE == "Tent"


def test_cards_in_wrappers_and_with_angle_brackets(spark):
    listing = (
        '<product-card-list><product-card data-t="a > b" handle="one"><a title="x > y" href="/products/one">1</a>'
        "</product-card><PRODUCT-CARD handle='two'><a class=z></a><a href=products/two>2</a></PRODUCT-CARD></product-card-list>"
    )
    pages = pages_df(spark, [(f"{BASE}/all", listing, None)])
    seeds = spark.createDataFrame([(1, f"{BASE}/all", BASE, dt.datetime(2025, 6, 1))], CRAWL_SEEDS_SCHEMA)
    cards = ex.product_cards(pages, seeds).orderBy("card_seq").collect()
    assert [(r.card_seq, r.Product_Handle, r.Product_Link) for r in cards] == [
        (1, "one", f"{BASE}/products/one"), (2, "two", f"{BASE}/products/two")
    ]


def test_links_resolve_like_urljoin(spark):
    from urllib.parse import urljoin

    from shelfwatch.functions.expressions import resolve_url

    bases = ["https://shop.example", "https://shop.example/", "https://shop.example/a/b/c/d?x=1#y"]
    links = [
        "", "p", "./p", "../p", "../../../../../../p", "/a/b/..", "/a/b/.", "/a/./b/../../c", "..", ".", "?q=1", "#top",
        "//cdn.example/x", "http://other.example/y", "mailto:a@b.example", " /padded", "/products/%D7%AA?v=1&w=2#z",
        "/" + "d/" * 12 + "../" * 9 + "end",
    ]
    df = spark.createDataFrame([(b, h) for b in bases for h in links], "base string, href string")
    for row in df.select("base", "href", resolve_url("base", "href").alias("url")).collect():
        assert row.url == urljoin(row.base, row.href.strip()), (row.base, row.href)


def test_failures_summary_and_unlinked(shop):
    pages, seeds = shop
    cards = ex.product_cards(pages, seeds)
    failed = sorted((r.Product_Handle, r.Product_Link, r.Error) for r in ex.failed_links(cards, pages).collect())
    assert failed == [
        ("empty", f"{BASE}/products/empty", None),
        ("gone", f"{BASE}/products/gone", "timeout"),
        ("home", BASE, None),
        ("qs", f"{BASE}/products/trail-pack?variant=1&ref=grid", None),
    ]
    s = ex.crawl_fetch_summary(pages).collect()[0]
    assert (s.n_pages, s.n_failed, s.n_listing, s.n_product, s.n_product_without_block) == (6, 1, 0, 4, 1)
    unlinked = {r.url for r in ex.unlinked_product_pages(pages, cards).collect()}
    assert unlinked == {f"{BASE}/products/stray"}


def test_attribute_names_inside_quoted_values_are_text(spark):
    listing = (
        """<link title='x rel="next" href="/wrong"' rel=stylesheet href=/style><link data-x=" rel=prev" REL = "next nofollow" """
        """title=" href=/wrong" HREF='/all?page=2'><product-card title="the handle=wrong one" handle=right>"""
        """<a title="see href=wrong" name=top>x</a><a title=" href='/wrong'" href="/ok">y</a></product-card>"""
    )
    pages = pages_df(spark, [(f"{BASE}/all", listing, None)])
    seeds = spark.createDataFrame([(1, f"{BASE}/all", BASE, dt.datetime(2025, 6, 1))], CRAWL_SEEDS_SCHEMA)
    assert [r.next_url for r in ex.next_page_link(pages, seeds).collect()] == [f"{BASE}/all?page=2"]
    assert [(r.Product_Handle, r.Product_Link) for r in ex.product_cards(pages, seeds).collect()] == [("right", f"{BASE}/ok")]


def test_long_chain_takes_few_rounds_and_stops_before_a_revisit(spark, monkeypatch):
    from shelfwatch.operators.graph import follow_links

    # Pages 0 to 999; the last one points back to page 10.
    links = spark.createDataFrame([("r", n, n + 1 if n < 999 else 10) for n in range(1000)], "run string, page long, next_page long")
    starts = spark.createDataFrame([("r", 0, "a"), ("r", 990, "b"), ("r", 5000, "c")], "run string, page long, chain string")
    saved, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, *args: saved.append(1) or checkpoint(df, *args))
    found = follow_links(starts, links, ["run"], "page", "next_page")
    chains = {name: [] for name in "abc"}
    for row in found.orderBy("seq").collect():
        chains[row.chain].append(row.page)
    assert chains == {"a": list(range(1000)), "b": [*range(990, 1000), *range(10, 990)], "c": [5000]}
    assert len(saved) <= 2 * 12 + 1


def test_causes_of_missing_products(spark):
    def listing(*names, next_page=None):
        link = f'<link rel="next" href="{next_page}">' if next_page else ""
        return link + "".join(f'<product-card handle="{n}"><a href="/products/{n}">x</a></product-card>' for n in names)

    product = "<script>aco_allProducts.set(`p`, {});</script>"
    runs = [dt.datetime(2025, 6, day, 9) for day in (1, 2, 3)]
    first = {"/all": listing("a", "b", "c", "d", "d", next_page="/all?page=2"), "/all?page=2": listing("e", "f"), "/sale": listing("g", "a"),
             **{f"/products/{n}": product for n in "abcdefg"}}
    # The second run: b's page fails, c's is missing, d has no data, page 2 fails and g is taken off.
    second = first | {"/products/b": None, "/products/d": "<p>empty</p>", "/all?page=2": None, "/sale": listing("a")}
    del second["/products/c"]
    rows = [(BASE + url, run, FETCHED, html, None if html else "timeout")
            for run, run_pages in zip(runs, (first, second, first)) for url, html in run_pages.items()]
    pages = spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA)
    seeds = spark.createDataFrame([(n, f"{BASE}/{name}", BASE, runs[0]) for n, name in enumerate(("all", "sale"))], CRAWL_SEEDS_SCHEMA)
    found = sorted((r.run_at, r.Product_Link[-1], r.cause, r.Error) for r in ex.missing_products(pages, seeds).collect())
    causes = [("b", "page_failed", "timeout"), ("c", "page_failed", None), ("d", "no_data", None), ("e", "listing_failed", None),
              ("f", "listing_failed", None), ("g", "delisted", None)]
    assert found == [(runs[1], *cause) for cause in causes]


def test_snapshot_rows(shop):
    pages, seeds = shop
    rows = crawl.snapshot_rows(pages, seeds).orderBy("row_seq").collect()
    assert [(r.Product_Page, r.Variant_Title, r.Variant_Qty) for r in rows] == [
        (f"{BASE}/products/trail-pack", "Red", -2),
        (f"{BASE}/products/trail-pack", "Blue", 4),
    ]
    assert all(r.Snapshot_Timestamp == RUN and r.Product_ID == 10000001 for r in rows)
    # The first variant carries the product's flag.
    assert [r.Variant_Available for r in rows] == [True, True]


BLOCK = re.compile(r"aco_allProducts\.set\(`([^`]+)`\s*,\s*(\{.*?\})\);", re.DOTALL)


def test_blocks_match_python_re(spark, sf001):
    pages = read_crawl_pages(spark, sf001)
    got = sorted((r.url, str(r.run_at), r.block_seq, r.handle, r.block) for r in ex.product_blocks(pages).collect())
    want = []
    for p in pages.where("html is not null").collect():
        for i, (h, b) in enumerate(BLOCK.findall(p.html), 1):
            want.append((p.url, str(p.run_at), i, h, b))
    assert got == sorted(want)


def render_product_page(handle, product, variants):
    """A product page in the shop's embedded-script shape, built from history rows."""
    tags = ", ".join('"' + t + '"' for t in product["tags"])
    lines = [
        "<html><body><div class='gallery'>images</div><script>",
        f"  aco_allProducts.set(`{handle}`, {{",
        f"    availableForSale: {str(product['available']).lower()},",
        f'    id: "{product["id"]}",',
        f"    priceRange: {{ maxVariantPrice: {{ amount: `{product['max']:,.2f}` }}, minVariantPrice: {{ amount: `{product['min']:,.2f}` }} }},",
        f"    publishedAt: `{product['published']}`,",
        f"    tags: [{tags}],",
        f"    title: `{product['title']}`,",
        "    variants: [",
    ]
    for v in variants:
        lines.append(
            f"      {{ availableForSale: {str(v['available']).lower()}, quantityAvailable: {v['qty']}, "
            f"price: {{ amount: `{v['price']:,.2f}`, currencyCode: `{v['currency']}` }}, title: `{v['title']}` }},"
        )
    lines += ["    ]", "  });", "</script></body></html>"]
    return "\n".join(lines)


def test_rendered_pages_extract_back_to_their_rows(spark, sf001):
    from pyspark.sql import functions as F

    from shelfwatch.sources.tables import read_history

    hist = read_history(spark, sf001)
    stamp = hist.agg(F.max("Snapshot_Timestamp")).first()[0]
    rows = (
        hist.where((F.col("Snapshot_Timestamp") == stamp) & F.col("Published_At").isNotNull() & F.col("Tags_List").isNotNull())
        .where(F.col("Variant_Qty").isNotNull() & F.col("Variant_Price").isNotNull() & F.col("Product_ID").isNotNull())
        .dropDuplicates(["Product_ID", "Variant_Title"])
        .collect()
    )
    by_product = {}
    for r in rows:
        if "`" in (r.Variant_Title or "") or "`" in (r.Product_Title_HE or "") or not r.Variant_Title:
            continue
        by_product.setdefault(r.Product_ID, []).append(r)
    pages = []
    for pid, vs in sorted(by_product.items()):
        vs.sort(key=lambda r: r.row_seq)
        head = vs[0]
        product = {
            "available": head.Product_Available, "id": pid, "max": float(head.Price_Max), "min": float(head.Price_Min),
            "published": head.Published_At.strftime("%Y-%m-%dT%H:%M:%SZ"), "tags": head.Tags_List,
            "title": head.Product_Title_HE,
        }
        variants = [
            {"available": v.Variant_Available, "qty": v.Variant_Qty, "price": float(v.Variant_Price),
             "currency": v.Variant_Currency, "title": v.Variant_Title}
            for v in vs
        ]
        pages.append((f"{BASE}/products/p{pid}", render_product_page(f"p{pid}", product, variants), None))
    assert len(pages) >= 5
    df = pages_df(spark, pages)
    blocks = ex.product_blocks(df)
    attrs = {r.Product_ID: r for r in ex.product_attributes(blocks).collect()}
    got_variants = {(r.url, r.Variant_Title): r for r in ex.variant_rows(blocks).collect()}
    for pid, vs in by_product.items():
        a = attrs[pid]
        head = sorted(vs, key=lambda r: r.row_seq)[0]
        assert a.Product_Title_HE == head.Product_Title_HE
        assert a.Tags_List == head.Tags_List and a.Tags == ", ".join(head.Tags_List)
        assert a.Price_Max == head.Price_Max and a.Price_Min == head.Price_Min
        assert (a.Published_Date, a.Published_Time) == (head.Published_Date, head.Published_Time)
        for v in vs:
            g = got_variants[(f"{BASE}/products/p{pid}", v.Variant_Title)]
            assert (g.Variant_Qty, g.Variant_Price, g.Variant_Currency, g.Variant_Available) == (
                v.Variant_Qty, v.Variant_Price, v.Variant_Currency, v.Variant_Available,
            )
