"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven site event types a clean event may carry (after trim and lower-case).
KNOWN_EVENT_TYPES = ("page_view", "product_view", "search", "add_to_cart",
                     "remove_from_cart", "checkout_start", "purchase")

# Purchase statuses that count as revenue.
REVENUE_STATUSES = ("paid", "shipped")

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_event_type(c: str | Column = "event_type") -> Column:
    return F.lower(F.trim(col(c)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week holding date ``d``."""
    d = col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds as a double, exact to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / 1e6


def valid_lines(lines: str | Column = "lines") -> Column:
    """Purchase lines with a positive quantity and a known unit price."""
    return F.filter(col(lines), lambda l: (l["quantity"] > 0) & l["unit_price_cents"].isNotNull())


def goods_cents(lines: str | Column = "lines") -> Column:
    """Sum of quantity x unit price over the valid lines (0 when there are none)."""
    return F.aggregate(valid_lines(lines), F.lit(0).cast("bigint"),
                       lambda acc, l: acc + l["quantity"].cast("bigint") * l["unit_price_cents"])


def valid_units(lines: str | Column = "lines") -> Column:
    return F.aggregate(valid_lines(lines), F.lit(0).cast("bigint"),
                       lambda acc, l: acc + l["quantity"].cast("bigint"))


def title_case(c: str | Column) -> Column:
    """First letter upper-case, the rest lower-case."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def category_parts(path: str | Column = "category_path") -> Column:
    """Category path split on '>', parts trimmed and title-cased."""
    return F.transform(F.split(col(path), ">"), lambda p: title_case(F.trim(p)))


def top_category(path: str | Column = "category_path") -> Column:
    return title_case(F.trim(F.split(col(path), ">")[0]))


def is_json_object(c: str | Column) -> Column:
    """True when the string parses as a JSON object (keys are listed only for objects)."""
    return F.json_object_keys(col(c)).isNotNull()


def json_value(c: str | Column, path: str, kind: str) -> Column:
    """The value at ``path`` of a JSON text if it is a ``kind`` there ('string' or 'bigint'), else null.

    Unlike get_json_object, this tells the number 5 from the string "5".
    """
    doc = F.try_parse_json(col(c))
    found = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.when(found == kind.upper(), F.try_variant_get(doc, path, kind))


def norm_space(c: str | Column) -> Column:
    """Runs of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def norm_email(c: str | Column = "email") -> Column:
    """Email trimmed and lower-cased; empty becomes null."""
    e = F.lower(F.trim(col(c)))
    return F.when(e != "", e)


def conform(df, ddl: str):
    """Select the columns of ``ddl`` in order, cast to the declared types."""
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
