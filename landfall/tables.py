"""Declared target tables of the ticket warehouse and their load options.

A :class:`TableSpec` is the single source of truth for a target table: column
order, Spark types, which columns are required, text widths, fixed-width
(``char``) padding, column defaults and the storage layout (distribution and
sort keys).  :class:`LoadOptions` carries the per-load rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Kinds of typed columns understood by the loader.
INT = "int"
SMALLINT = "smallint"
BIGINT = "bigint"
DECIMAL = "decimal(8,2)"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
CHAR = "char"
VARCHAR = "varchar"


@dataclass(frozen=True)
class ColumnSpec:
    """One target column.

    ``kind`` is one of the kind constants above; ``width`` applies to ``char``
    and ``varchar``; ``required`` mirrors ``not null``; ``default`` is used only
    when an input lacks the column entirely.
    """

    name: str
    kind: str
    required: bool = False
    width: int | None = None
    default: object | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            INT: T.IntegerType(),
            SMALLINT: T.ShortType(),
            BIGINT: T.LongType(),
            DECIMAL: T.DecimalType(8, 2),
            BOOLEAN: T.BooleanType(),
            DATE: T.DateType(),
            TIMESTAMP: T.TimestampNTZType(),
            CHAR: T.StringType(),
            VARCHAR: T.StringType(),
        }[self.kind]

    @property
    def ddl_type(self) -> str:
        if self.kind in (CHAR, VARCHAR):
            return f"{self.kind}({self.width})"
        return self.kind

    @property
    def is_text(self) -> bool:
        return self.kind in (CHAR, VARCHAR)


@dataclass(frozen=True)
class LoadOptions:
    """Rules of one bulk load.

    ``delimiter`` separates fields; ``skip_header`` drops that many leading
    lines of every file; ``fill_record`` accepts short records and fills the
    missing trailing columns with NULL; ``max_errors`` is the number of rejected
    records a single file may hold and still be appended; ``time_format`` is
    ``"iso"`` (``yyyy-MM-dd HH:mm:ss``) or ``"mdy"`` (``M/d/yyyy H:mm:ss``).
    """

    delimiter: str = "|"
    skip_header: int = 1
    fill_record: bool = False
    max_errors: int = 0
    time_format: str = "iso"


@dataclass(frozen=True)
class TableSpec:
    """A target table: id, name, columns, layout and default load options."""

    id: int
    name: str
    columns: tuple[ColumnSpec, ...]
    distribution_key: str
    sort_key: str
    options: LoadOptions = field(default_factory=LoadOptions)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def key_column(self) -> str:
        return self.columns[0].name

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``; ``not null`` is recorded as a comment
        because Parquet tables do not enforce it (the loader does)."""
        parts = []
        for c in self.columns:
            text = f"`{c.name}` {c.ddl_type}"
            if c.default is not None:
                text += f" DEFAULT {str(c.default).lower()}"
            if c.required:
                text += " COMMENT 'not null'"
            parts.append(text)
        return ", ".join(parts)


def _c(name, kind, required=False, width=None, default=None):
    return ColumnSpec(name, kind, required, width, default)


# The ten event-preference flags of a user, in file order.
PREFERENCES = (
    "likesports", "liketheatre", "likeconcerts", "likejazz", "likeclassical",
    "likeopera", "likerock", "likevegas", "likebroadway", "likemusicals",
)

USERS = TableSpec(
    1, "users",
    (
        _c("userid", INT, True), _c("username", CHAR, width=8),
        _c("firstname", VARCHAR, width=30), _c("lastname", VARCHAR, width=30),
        _c("city", VARCHAR, width=30), _c("state", CHAR, width=2),
        _c("email", VARCHAR, width=100), _c("phone", CHAR, width=14),
        *(_c(p, BOOLEAN) for p in PREFERENCES),
    ),
    "userid", "userid", LoadOptions("|", 1, True, 0),
)

VENUE = TableSpec(
    2, "venue",
    (
        _c("venueid", SMALLINT, True), _c("venuename", VARCHAR, width=100),
        _c("venuecity", VARCHAR, width=30), _c("venuestate", CHAR, width=2),
        _c("venueseats", INT),
    ),
    "venueid", "venueid", LoadOptions("|", 1, True, 0),
)

CATEGORY = TableSpec(
    3, "category",
    (
        _c("catid", SMALLINT, True), _c("catgroup", VARCHAR, width=10),
        _c("catname", VARCHAR, width=10), _c("catdesc", VARCHAR, width=50),
    ),
    "catid", "catid", LoadOptions("|", 1, True, 0),
)

DATE_TABLE = TableSpec(
    4, "date",
    (
        _c("dateid", SMALLINT, True), _c("caldate", DATE, True),
        _c("day", CHAR, True, 3), _c("week", SMALLINT, True),
        _c("month", CHAR, True, 5), _c("qtr", CHAR, True, 5),
        _c("year", SMALLINT, True), _c("holiday", BOOLEAN, default=False),
    ),
    "dateid", "dateid", LoadOptions("|", 1, True, 0),
)

EVENT = TableSpec(
    5, "event",
    (
        _c("eventid", INT, True), _c("venueid", SMALLINT, True),
        _c("catid", SMALLINT, True), _c("dateid", SMALLINT, True),
        _c("eventname", VARCHAR, width=200), _c("starttime", TIMESTAMP),
    ),
    "eventid", "dateid", LoadOptions("|", 1, True, 0),
)

LISTING = TableSpec(
    6, "listing",
    (
        _c("listid", INT, True), _c("sellerid", INT, True), _c("eventid", INT, True),
        _c("dateid", SMALLINT, True), _c("numtickets", SMALLINT, True),
        _c("priceperticket", DECIMAL), _c("totalprice", DECIMAL),
        _c("listtime", TIMESTAMP),
    ),
    "listid", "dateid", LoadOptions("|", 1, False, 5),
)

SALES = TableSpec(
    7, "sales",
    (
        _c("salesid", INT, True), _c("listid", INT, True), _c("sellerid", INT, True),
        _c("buyerid", INT, True), _c("eventid", INT, True), _c("dateid", SMALLINT, True),
        _c("qtysold", SMALLINT, True), _c("pricepaid", DECIMAL), _c("commission", DECIMAL),
        _c("saletime", TIMESTAMP),
    ),
    "listid", "dateid", LoadOptions("\t", 1, False, 100, "mdy"),
)

#: Texts delivered as delimited files, whose quoted fields hold line breaks. Text of any length fits.
DOCUMENTS = TableSpec(
    8, "documents",
    (
        _c("doc_id", BIGINT, True), _c("lang", VARCHAR, width=2**31 - 1),
        _c("source", VARCHAR, width=2**31 - 1), _c("text", VARCHAR, width=2**31 - 1),
    ),
    "doc_id", "doc_id", LoadOptions("|", 1, False, 0),
)

TICKET_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (USERS, VENUE, CATEGORY, DATE_TABLE, EVENT, LISTING, SALES)
}

# Error codes of rejected records and their reasons, in check order.
ERROR_REASONS = {
    1: "unbalanced quote",
    2: "extra fields",
    3: "missing fields",
    4: "null in required column",
    5: "invalid value",
    6: "value too long",
}


def spec(name: str) -> TableSpec:
    """Look up one of the seven ticket tables by name."""
    return TICKET_TABLES[name]
