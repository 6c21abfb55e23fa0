"""Parsing of archived daily rate documents.

A document is the service's XML response for one requested day: a
``ValCurs`` root with ``Valute`` children holding ``NumCode``, ``CharCode``,
``Nominal``, ``Name`` and ``Value``.  Bodies are decoded in their declared
encoding (windows-1251 or utf-8) and parsed with Spark's ``from_xml``:

* every field is read as ``array<string>`` so that a field repeated inside an
  item keeps its *first* occurrence (a plain string would keep the last);
* text keeps surrounding spaces; attributes and unknown elements are ignored;
* a body that is not well-formed lands in the corrupt-record column, or has
  more than one element at its top, which the parser doesn't read.

Items are typed and checked inside the document's array, so a document is
parsed once, whatever is made of it.  Rows take the *requested* day, never the
document's own ``Date`` attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.charset import decode_body, declared_encoding
from ratewise.functions.numbers import comma_number
from ratewise.operators.partitioning import fence, spread

FIELDS = ("NumCode", "CharCode", "Nominal", "Name", "Value")
CORRUPT = "_corrupt_record"
ITEM_TYPE = "struct<" + ",".join(f"{f}:array<string>" for f in FIELDS) + ">"
DOCUMENT_TYPE = f"struct<Valute:array<{ITEM_TYPE}>,{CORRUPT}:string>"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}

# Limits the raw table declares.
MAX_CHAR_CODE = 3
MAX_NUM_CODE = 10


def fetched_ok(docs: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("content").isNotNull()


# Comments, CDATA sections, instructions and the document type; tags with quoted attributes; text between them.
_TOKEN = (r"""(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>"""
          r"""|<(?:[^<>"'!?]++|[!?]|"[^"]*+"|'[^']*+')++>|[^<]++""")


def single_root(text: Column) -> Column:
    """Whether a body holds one element, of any name, with only comments, instructions and white space around it.

    The depth of open elements is followed from tag to tag.  Whether names of tags match is left to the parser.
    """
    def follow(state: Column, token: Column) -> Column:
        tag = token.startswith("<") & ~token.startswith("<!") & ~token.startswith("<?")
        depth = state["depth"] + F.when(~tag | token.endswith("/>"), 0).when(token.startswith("</"), -1).otherwise(1)
        text_outside = (state["depth"] == 0) & F.when(
            token.startswith("<"), token.startswith("<![CDATA[")).otherwise(token.rlike(r"[^\s\x{FEFF}]"))
        return F.struct(depth.alias("depth"), (state["roots"] + (tag & (depth == 0)).cast("int")).alias("roots"),
                        (state["stray"] | text_outside).alias("stray"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"), F.lit(False).alias("stray"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), start, follow,
                       lambda end: (end["depth"] == 0) & (end["roots"] == 1) & ~end["stray"])


def parse_documents(docs: DataFrame) -> DataFrame:
    """Documents with their parsed items and the reasons to refuse them.

    Adds ``fetch_ok``, ``malformed``, ``items`` (typed ``Valute`` children with
    the rules each breaks; NULL when there are none) and ``reasons`` (distinct;
    empty for a document that may be loaded) to the document columns.
    """
    enc = declared_encoding(F.col("content"))
    text = decode_body(F.col("content"), enc)
    ok = F.coalesce(fetched_ok(docs), F.lit(False))
    bodies = fence(spread(docs).select("doc_id", "rate_date", "requested_at", "http_status", ok.alias("fetch_ok"),
                                       F.when(ok, text).alias("_text")))
    parsed = fence(bodies.select(
        "doc_id", "rate_date", "requested_at", "http_status", "fetch_ok",
        F.coalesce(single_root(F.col("_text")), F.lit(False)).alias("_single"),
        F.from_xml("_text", DOCUMENT_TYPE, XML_OPTIONS).alias("_doc")))
    malformed = F.col("fetch_ok") & (~F.col("_single") | F.col(f"_doc.{CORRUPT}").isNotNull())
    typed = F.transform("_doc.Valute", lambda item: F.struct(*item_columns(item)))
    checked = fence(parsed.select(
        "doc_id", "rate_date", "requested_at", "http_status", "fetch_ok", malformed.alias("malformed"),
        F.transform(typed, lambda item: F.struct(*[item[c].alias(c) for c in ITEM_COLUMNS],
                                                 item_reasons(item).alias("reasons"))).alias("items")))
    reasons = (F.when(~F.col("fetch_ok"), F.array(F.lit("fetch_failed")))
               .when(F.col("malformed"), F.array(F.lit("malformed")))
               .otherwise(F.coalesce(F.array_distinct(F.flatten("items.reasons")), F.array().cast("array<string>"))))
    return fence(checked.withColumn("reasons", reasons))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def item_columns(item: Column) -> list[Column]:
    """Typed, defaulted columns of one ``Valute`` item.

    An absent element gives the default (nominal 1, name ``''``, value 0,
    NULL codes); an empty element gives NULL.
    """
    num_code = F.nullif(_first(item["NumCode"]), F.lit(""))
    char_code = F.nullif(_first(item["CharCode"]), F.lit(""))
    name = F.when(item["Name"].isNull(), F.lit("")).otherwise(F.nullif(_first(item["Name"]), F.lit("")))
    nominal = F.when(item["Nominal"].isNull(), F.lit(1)).otherwise(comma_number(_first(item["Nominal"]), "int"))
    value = (F.when(item["Value"].isNull(), F.lit(0).cast("decimal(18,6)"))
              .otherwise(comma_number(_first(item["Value"]), "decimal(18,6)")))
    return [num_code.alias("num_code"), char_code.alias("char_code"), nominal.cast("int").alias("nominal"),
            name.alias("name"), value.alias("value")]


ITEM_COLUMNS = ("num_code", "char_code", "nominal", "name", "value")


def item_reasons(item: Column) -> Column:
    """Array of the rules a typed item breaks (empty when it is valid)."""
    reasons = [
        F.when(item["num_code"].isNull() | item["char_code"].isNull(), F.lit("missing_code")),
        F.when((F.char_length(item["char_code"]) > MAX_CHAR_CODE) | (F.char_length(item["num_code"]) > MAX_NUM_CODE),
               F.lit("code_too_long")),
        F.when(item["name"].isNull(), F.lit("bad_name")),
        F.when(item["nominal"].isNull(), F.lit("bad_nominal")),
        F.when(item["value"].isNull(), F.lit("bad_value")),
    ]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def document_items(parsed: DataFrame) -> DataFrame:
    """One row per ``Valute`` child of each well-formed, fetched document of ``parse_documents``."""
    rows = (parsed.where(F.col("fetch_ok") & ~F.col("malformed"))
            .select("doc_id", "rate_date", "requested_at", F.posexplode("items").alias("item_pos", "item")))
    return rows.select("doc_id", F.col("item_pos").cast("int").alias("item_pos"), "rate_date", "requested_at",
                       *[F.col(f"item.{c}").alias(c) for c in ITEM_COLUMNS],
                       (F.size("item.reasons") == 0).alias("valid"))
