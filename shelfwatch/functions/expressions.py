"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.schemas import MONEY

# Time zone of the shop; publication times are reported in it.
SHOP_ZONE = "Asia/Jerusalem"

# Base name of a snapshot file: <prefix>_YYYY-MM-DD_HH-MM.csv
STAMP_FORMAT = "yyyy-MM-dd_HH-mm"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_non_null(value: str | Column, order: str | Column) -> Column:
    """The value of ``value`` at the greatest ``order`` among rows where it is not null.

    ``max_by`` alone would return a null when the latest row holds one; ordering
    by a key that is null exactly where the value is null skips those rows.
    """
    v = col(value)
    return F.max_by(v, F.when(v.isNotNull(), col(order)))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space, tabs, line breaks)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


# ---------------------------------------------------------------- URLs

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _remove_dot_segments(path: Column) -> Column:
    """Follow the ``.`` and ``..`` segments of a URL path that starts with ``/``."""
    segments = F.split(path, "/", -1)

    def follow(kept: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))))
            .when(segment == ".", kept)
            .otherwise(F.array_append(kept, segment))
        )

    kept = F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"), follow)
    folder = F.when(F.element_at(segments, -1).isin(".", "..") & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(kept, "/"), folder)


def resolve_url(base: str | Column, href: str | Column) -> Column:
    """Resolve ``href`` against ``base`` the way a browser does (RFC 3986).

    Handles absolute, protocol-relative, root-relative, query-only,
    fragment-only, empty and bare relative references.
    """
    b = col(base)
    h = F.regexp_replace(col(href), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    scheme = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    origin = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    base_no_frag = F.regexp_replace(b, r"#.*$", "")
    base_no_query = F.regexp_replace(base_no_frag, r"\?.*$", "")
    base_path = F.regexp_extract(b, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    base_dir = F.when(base_path == "", F.lit("/")).otherwise(
        F.regexp_replace(base_path, r"[^/]*$", "")
    )

    def split_ref(ref: Column) -> tuple[Column, Column]:
        path = F.regexp_extract(ref, r"^([^?#]*)", 1)
        rest = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
        return path, rest

    rel_path, rel_rest = split_ref(h)
    merged = F.concat(origin, _remove_dot_segments(F.concat(base_dir, rel_path)), rel_rest)
    rooted = F.concat(origin, _remove_dot_segments(rel_path), rel_rest)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h == "", b)
        .when(h.startswith("#"), F.concat(base_no_frag, h))
        .when(h.startswith("?"), F.concat(base_no_query, h))
        .when(h.startswith("/"), rooted)
        .otherwise(merged)
    )


def url_origin(url: str | Column) -> Column:
    """Scheme and authority of a URL, e.g. ``https://shop.example``."""
    return F.lower(F.regexp_extract(col(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1))


def url_path(url: str | Column) -> Column:
    """Path part of an absolute URL (empty for a bare site root)."""
    return F.regexp_extract(col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def decode_amp(c: str | Column) -> Column:
    return F.replace(col(c), F.lit("&amp;"), F.lit("&"))


# ---------------------------------------------------------------- typing


def clean_price(c: str | Column) -> Column:
    """Price text such as ``1,250.00`` as a decimal; null when it does not parse."""
    return F.translate(col(c), ",", "").try_cast(MONEY)


def parse_flag(c: str | Column) -> Column:
    """Exactly ``true`` or ``false``; anything else is null."""
    v = col(c)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def parse_bool_text(c: str | Column) -> Column:
    """Boolean text as written by a CSV writer (``True``/``False``, any case)."""
    v = F.lower(col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def parse_quantity(c: str | Column) -> Column:
    """Signed integer stock; null when invalid."""
    return col(c).try_cast("long")


def parse_instant(c: str | Column) -> Column:
    """An ISO-8601 instant with a full date; without an offset it is taken as UTC; null if invalid."""
    v = F.regexp_replace(strip_ws(col(c)), " ", "T")
    timed = F.when(v.rlike(r"T.*(Z|[+\-]\d\d(:?\d\d)?)$"), v).otherwise(F.concat(v, F.lit("Z")))
    return (
        F.when(v.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_timestamp(F.concat(v, F.lit("T00:00:00Z"))))
        .when(v.rlike(r"^\d{4}-\d\d-\d\dT"), F.try_to_timestamp(timed))
    )


def parse_date(c: str | Column) -> Column:
    """A full ISO date; null for anything shorter or invalid."""
    return F.when(col(c).rlike(r"^\d{4}-\d\d-\d\d$"), col(c).try_cast("date"))


def local_wall_clock(ts: str | Column, zone: str = SHOP_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, as ``timestamp_ntz``.

    Independent of the session time zone: the instant is first rendered in the
    session zone and then converted from that zone to ``zone``.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), col(ts).cast("timestamp_ntz"))


def published_date(ts: str | Column, zone: str = SHOP_ZONE) -> Column:
    return F.to_date(local_wall_clock(ts, zone))


def published_time(ts: str | Column, zone: str = SHOP_ZONE) -> Column:
    return F.date_format(local_wall_clock(ts, zone), "HH:mm:ss")


def tags_array(tags: str | Column) -> Column:
    """Tag text split on commas and stripped; ``""`` gives ``[""]``."""
    return F.transform(F.split(col(tags), ",", -1), strip_ws)


def normalize_tags(block: str | Column) -> Column:
    """Tags of an embedded product object as ``a, b, c``; ``""`` when there are none.

    Takes the first ``tags: [...]`` list, splits it on commas and strips each
    item of white space, then of double quotes, then of single quotes.
    Escapes such as ``\\u0026`` are kept as written.
    """
    b = col(block)
    pattern = r"(?s)tags\s*:\s*\[(.*?)\]"
    inner = F.regexp_extract(b, pattern, 1)
    items = F.transform(
        F.split(inner, ",", -1),
        lambda t: F.regexp_replace(
            F.regexp_replace(strip_ws(t), r'^"+|"+$', ""), r"^'+|'+$", ""
        ),
    )
    return F.when(b.rlike(pattern), F.array_join(items, ", ")).otherwise(F.lit(""))


# ---------------------------------------------------------------- stamps


def stamp_from_name(name: str | Column, prefix: str = "catalog") -> Column:
    """Run stamp encoded in a snapshot file name, or null if the name has none
    or names an impossible date or time."""
    m = rf"^{prefix}_(\d{{4}})-(\d{{2}})-(\d{{2}})_(\d{{2}})-(\d{{2}})\.csv$"
    n = col(name)

    def part(i: int) -> Column:
        return F.regexp_extract(n, m, i).try_cast("int")

    return F.when(
        n.rlike(m),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def stamp_to_name(ts: str | Column, prefix: str = "catalog") -> Column:
    return F.concat(F.lit(f"{prefix}_"), F.date_format(col(ts), STAMP_FORMAT), F.lit(".csv"))


def base_name(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


# ---------------------------------------------------------------- reports


def variant_key(product_id: str | Column, title: str | Column) -> Column:
    """``<id>_<title>``; the id is written as plain digits."""
    return F.concat(col(product_id).cast("string"), F.lit("_"), col(title))


def units_sold(delta: str | Column) -> Column:
    """Size of a fall in stock; 0 for a rise, no change or no previous value."""
    return F.coalesce(F.greatest(-col(delta), F.lit(0)), F.lit(0)).cast("long")


def units_added(delta: str | Column) -> Column:
    """Size of a rise in stock; 0 otherwise."""
    return F.coalesce(F.greatest(col(delta), F.lit(0)), F.lit(0)).cast("long")


def inventory_value(qty: str | Column, price: str | Column) -> Column:
    """Stock on hand times price when stock is positive, else 0."""
    q, p = col(qty), col(price)
    return F.when(q > 0, q * p).otherwise(F.lit(0))


def refund_liability(qty: str | Column, price: str | Column) -> Column:
    """Back-orders times price when stock is negative (a negative amount), else 0."""
    q, p = col(qty), col(price)
    return F.when(q < 0, q * p).otherwise(F.lit(0))


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(col(d), "EEEE")


def month_name(d: str | Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(col(d), "MMMM")
