"""Rate documents: hand-made cases and a plain-Python reading of the archives."""

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewise import schemas as S
from ratewise.plans import ingest as I
from ratewise.sources.xml_rates import parse_documents
from tests.compare import diff
from tests.conftest import data_dir

DAY = dt.date(2025, 7, 6)
REQ = dt.datetime(2025, 7, 6, 3, 0)

# A made-up daily document, encoded as windows-1251 as the service sends it.
BASE_DOC = ('<?xml version="1.0" encoding="windows-1251"?>\n<ValCurs Date="05.07.2025">\n'
            '  <Valute ID="R01010"><NumCode>036</NumCode><CharCode>AUD</CharCode><Nominal>1</Nominal>'
            '<Name>Австралийский доллар</Name><Value>51,2500</Value></Valute>\n'
            '  <Valute><NumCode>999</NumCode><CharCode>ZZZ</CharCode></Valute>\n</ValCurs>')

NOW = dt.datetime(2027, 1, 2, 6, tzinfo=dt.timezone.utc)


def _docs(spark, bodies):
    rows = []
    for i, body in enumerate(bodies, start=1):
        status, content = (200, body) if not isinstance(body, tuple) else body
        if isinstance(content, str):
            content = content.encode("cp1251")
        rows.append((i, DAY, REQ + dt.timedelta(hours=i), status, content))
    return spark.createDataFrame(rows, S.RATE_DOCS)


def _wrap(items: str, encoding="windows-1251") -> str:
    return f'<?xml version="1.0" encoding="{encoding}"?>\n<ValCurs Date="01.01.2000">{items}</ValCurs>'


def test_base_document(spark):
    items = I.parsed_items(_docs(spark, [BASE_DOC])).orderBy("item_pos").collect()
    assert [(r["num_code"], r["char_code"], r["nominal"], r["name"], r["value"], r["valid"], r["rate_date"])
            for r in items] == [
        ("036", "AUD", 1, "Австралийский доллар", Decimal("51.250000"), True, DAY),
        ("999", "ZZZ", 1, "", Decimal("0.000000"), True, DAY)]


def test_utf8_declared_document(spark):
    body = _wrap("<Valute><NumCode>840</NumCode><CharCode>USD</CharCode><Name>Доллар США</Name>"
                 "<Value>80.5</Value></Valute>", "utf-8").encode("utf-8")
    r = I.parsed_items(_docs(spark, [body])).collect()[0]
    assert r["name"] == "Доллар США" and r["value"] == Decimal("80.500000")


def test_repeats_unknown_elements_and_spaces(spark):
    body = _wrap("<Valute ID='x'><NumCode>1</NumCode><CharCode>EUR</CharCode><Name>  Евро </Name>"
                 "<Value>1,5</Value><Value>9,9</Value><Memo>ignored</Memo></Valute>"
                 "<Valute><NumCode>2</NumCode><CharCode>EUR</CharCode><Name>Евро</Name><Value>2,5</Value></Valute>")
    docs = _docs(spark, [body])
    items = I.parsed_items(docs).orderBy("item_pos").collect()
    assert items[0]["value"] == Decimal("1.500000") and items[0]["name"] == "  Евро "
    raw = I.raw_from_documents(docs, NOW).collect()
    assert len(raw) == 1 and raw[0]["value"] == Decimal("2.500000") and raw[0]["num_code"] == "2"


@pytest.mark.parametrize("item, reason", [
    ("<NumCode>1</NumCode><CharCode>USD</CharCode><Name>x</Name><Value></Value>", "bad_value"),
    ("<NumCode>1</NumCode><CharCode>USD</CharCode><Name>x</Name><Value>abc</Value>", "bad_value"),
    ("<NumCode>1</NumCode><CharCode>USD</CharCode><Name>x</Name><Nominal>10,0</Nominal>", "bad_nominal"),
    ("<NumCode>1</NumCode><CharCode>USD</CharCode><Name>x</Name><Nominal></Nominal>", "bad_nominal"),
    ("<NumCode>1</NumCode><CharCode>USD</CharCode><Name></Name>", "bad_name"),
    ("<NumCode>1</NumCode><Name>x</Name>", "missing_code"),
    ("<NumCode>1</NumCode><CharCode></CharCode><Name>x</Name>", "missing_code"),
    ("<NumCode>1</NumCode><CharCode>USDX</CharCode><Name>x</Name>", "code_too_long"),
])
def test_invalid_item_rejects_the_whole_document(spark, item, reason):
    good = "<Valute><NumCode>2</NumCode><CharCode>EUR</CharCode><Name>y</Name><Value>1</Value></Valute>"
    docs = _docs(spark, [_wrap(good + f"<Valute>{item}</Valute>")])
    assert [r["reason"] for r in I.rejections(docs).collect()] == [reason]
    assert I.raw_from_documents(docs, NOW).count() == 0


def test_invalid_utf8_body_is_malformed(spark):
    body = _wrap("<Valute><NumCode>1</NumCode><CharCode>USD</CharCode><Name>x</Name></Valute>", "utf-8").encode()
    docs = _docs(spark, [body.replace(b"<Name>x", b"<Name>\xff\xfe")])
    assert [r["reason"] for r in I.rejections(docs).collect()] == ["malformed"]


def test_failed_fetch_malformed_and_empty_documents(spark):
    docs = _docs(spark, [(503, b"<html><body>Service Unavailable</body></html>"), (200, None),
                         BASE_DOC[:120], _wrap("")])
    reasons = sorted((r["doc_id"], r["reason"]) for r in I.rejections(docs).collect())
    assert reasons == [(1, "fetch_failed"), (2, "fetch_failed"), (3, "malformed")]
    assert I.raw_from_documents(docs, NOW).count() == 0
    assert [r["doc_id"] for r in parse_documents(docs).collect() if not r["reasons"]] == [4]


_ITEM = "<Valute><NumCode>1</NumCode><CharCode>USD</CharCode><Name>x</Name><Value>1</Value></Valute>"


@pytest.mark.parametrize("body, well_formed", [
    (f"<Rates>{_ITEM}</Rates>", True),
    (f"<Rates>{_ITEM}</Rates>junk", False),
    (f"<Rates>{_ITEM}</Rates><Rates>{_ITEM}</Rates>", False),
    (f'<r:Rates xmlns:r="urn:x">{_ITEM}</r:Rates> text', False),
    (f"<ValCurs><!-- </ValCurs> -->{_ITEM}</ValCurs>", True),
    (f"<ValCurs><Note><![CDATA[</ValCurs>]]></Note>{_ITEM}</ValCurs>", True),
    (f"<ValCurs><ValCurs/>{_ITEM}</ValCurs>", True),
    (f"<ValCurs a='>' b=\"/>\">{_ITEM}</ValCurs>\n<?end?><!-- <x> -->\n", True),
    (f"<!DOCTYPE ValCurs [<!ELEMENT ValCurs ANY>]><ValCurs>{_ITEM}</ValCurs>", True),
    (f"<ValCurs>{_ITEM}</ValCurs><![CDATA[ ]]>", False),
    (f"<ValCurs>{_ITEM}</ValCurs><open", False),
    (f"<ValCurs>{_ITEM}", False),
    (f"junk<ValCurs>{_ITEM}</ValCurs>", False),
    ("no markup", False),
])
def test_a_body_is_one_element_of_any_name(spark, body, well_formed):
    # All bodies are made up.
    reasons = [r["reason"] for r in I.rejections(_docs(spark, [body])).collect()]
    assert reasons == ([] if well_formed else ["malformed"])
    assert I.raw_from_documents(_docs(spark, [body]), NOW).count() == well_formed


def test_later_request_wins_and_missing_codes_keep_rows(spark):
    first = _wrap("<Valute><NumCode>1</NumCode><CharCode>USD</CharCode><Name>a</Name><Value>80</Value></Valute>"
                  "<Valute><NumCode>2</NumCode><CharCode>EUR</CharCode><Name>b</Name><Value>90</Value></Valute>")
    later = _wrap("<Valute><NumCode>1</NumCode><CharCode>USD</CharCode><Name>a</Name><Value>81</Value></Valute>")
    raw = {r["char_code"]: r["value"] for r in I.raw_from_documents(_docs(spark, [first, later]), NOW).collect()}
    assert raw == {"USD": Decimal("81.000000"), "EUR": Decimal("90.000000")}


# ---- a plain-Python reading of the archive ----------------------------------

_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _number(text, kind):
    text = text.replace(",", ".")
    if kind == "int":
        if not _INT.match(text):
            return None
        v = int(text)
        return v if -2**31 <= v < 2**31 else None
    if not _NUM.match(text):
        return None
    try:
        v = Decimal(text.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 12 else None


def python_items(path):
    out = []
    for doc in pq.read_table(path).to_pylist():
        if doc["http_status"] != 200 or doc["content"] is None:
            continue
        try:
            root = ET.fromstring(doc["content"])
        except ET.ParseError:
            continue
        for pos, item in enumerate(root.findall("Valute")):
            def text(tag):
                el = item.find(tag)
                return None if el is None else (el.text or "")
            num, code, nominal, name, value = (text(t) for t in ("NumCode", "CharCode", "Nominal", "Name", "Value"))
            num = num or None
            code = code or None
            name = "" if name is None else (name or None)
            nominal = 1 if nominal is None else _number(nominal, "int")
            value = Decimal("0.000000") if value is None else _number(value, "dec")
            valid = (num is not None and code is not None and len(code) <= 3 and len(num) <= 10
                     and None not in (name, nominal, value))
            out.append((doc["doc_id"], pos, doc["rate_date"], num, code, nominal, name, value, valid))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parser_matches_plain_python_reading(spark, folder):
    path = f"{data_dir(folder)}/rate_docs.parquet"
    docs = spark.read.schema(S.RATE_DOCS).parquet(path)
    got = [tuple(r) for r in I.parsed_items(docs).select(
        "doc_id", "item_pos", "rate_date", "num_code", "char_code", "nominal", "name", "value", "valid").collect()]
    expect = python_items(path)
    assert expect and not diff(got, expect), diff(got, expect)


def test_ingest_is_idempotent_and_incremental_matches_full(spark, tmp_path):
    from ratewise.plans.warehouse import RateWarehouse
    docs = spark.read.schema(S.RATE_DOCS).parquet(f"{data_dir('sf0.01')}/rate_docs.parquet")
    wh = RateWarehouse(spark, str(tmp_path / "wh"), key_buckets=4)
    split = F.lit("2025-01-01 00:00:00").cast("timestamp")
    first_now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    wh.ingest(docs.where(F.col("requested_at") < split), first_now)
    once = sorted(tuple(r) for r in wh.ingest(docs.where(F.col("requested_at") >= split), NOW).collect())
    twice = sorted(tuple(r) for r in wh.ingest(docs.where(F.col("requested_at") >= split), NOW).collect())
    assert once == twice
    full = sorted(tuple(r)[:-1] for r in I.raw_from_documents(docs, NOW).collect())
    assert sorted(r[:-1] for r in once) == full


# ---- whole-archive jobs against plain-Python versions ------------------------

def _python_documents(path):
    """Per document: (doc, reasons, items) from the plain-Python reading."""
    items_by_doc = {}
    for row in python_items(path):
        items_by_doc.setdefault(row[0], []).append(row)
    out = []
    for doc in pq.read_table(path, columns=["doc_id", "rate_date", "requested_at", "http_status"]).to_pylist():
        reasons = set()
        content = pq.read_table(path, filters=[("doc_id", "=", doc["doc_id"])], columns=["content"]).to_pylist()
        body = content[0]["content"]
        if doc["http_status"] != 200 or body is None:
            reasons.add("fetch_failed")
        else:
            try:
                ET.fromstring(body)
            except ET.ParseError:
                reasons.add("malformed")
        items = items_by_doc.get(doc["doc_id"], [])
        for _, _, _, num, code, nominal, name, value, _ in items:
            if num is None or code is None:
                reasons.add("missing_code")
            if (code is not None and len(code) > 3) or (num is not None and len(num) > 10):
                reasons.add("code_too_long")
            if name is None:
                reasons.add("bad_name")
            if nominal is None:
                reasons.add("bad_nominal")
            if value is None:
                reasons.add("bad_value")
        out.append((doc, reasons, items))
    return out


def _utc_naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_jobs_match_plain_python(spark, folder):
    from ratewise import jobs
    path = f"{data_dir(folder)}/rate_docs.parquet"
    documents = _python_documents(path)

    expect_rejects = [(d["doc_id"], d["rate_date"], _utc_naive(d["requested_at"]), r)
                      for d, reasons, _ in documents for r in reasons]
    got_rejects = [tuple(r) for r in jobs.rejected_rate_documents(spark, data_dir(folder)).collect()]
    assert not diff(got_rejects, expect_rejects), diff(got_rejects, expect_rejects)

    accepted = sorted(((d, items) for d, reasons, items in documents if not reasons),
                      key=lambda x: (x[0]["requested_at"], x[0]["doc_id"]))
    raw = {}
    for d, items in accepted:
        for _, _, day, num, code, nominal, name, value, _ in items:
            raw[(day, code)] = (day, num, code, nominal, name, value, jobs.LOAD_TIME.replace(tzinfo=None))
    got_raw = [tuple(r) for r in jobs.ingest_rate_documents(spark, data_dir(folder)).collect()]
    assert not diff(got_raw, list(raw.values())), diff(got_raw, list(raw.values()))

    per_pair = {}
    for d, items in accepted:
        last = {}
        for _, _, day, _, code, _, _, value, _ in items:
            last[(day, code)] = value
        for key, value in last.items():
            per_pair.setdefault(key, []).append(value)
    expect_restated = [(k[0], k[1], v[0], v[-1], len(v), len(set(v))) for k, v in per_pair.items()
                       if len(v) >= 2 and len(set(v)) > 1]
    got_restated = [tuple(r) for r in jobs.restated_document_rates(spark, data_dir(folder)).collect()]
    assert not diff(got_restated, expect_restated), diff(got_restated, expect_restated)

    loaded_days = {d["rate_date"] for d, _ in accepted}
    attempts = {}
    for d, _, _ in documents:
        attempts[d["rate_date"]] = attempts.get(d["rate_date"], 0) + 1
    day, expect_days = dt.date(2025, 7, 1), []
    while day <= dt.date(2027, 1, 1):
        expect_days.append((day, day.strftime("%d/%m/%Y"), day in loaded_days, attempts.get(day, 0)))
        day += dt.timedelta(days=1)
    got_days = [tuple(r) for r in jobs.catch_up_days(spark, data_dir(folder)).collect()]
    assert not diff(got_days, expect_days), diff(got_days, expect_days)
