"""Landed API pages and the listing documents inside them.

A landed page is one request attempt: its feed, requested city and offset,
HTTP status, fetch time and the response body (a JSON array of listing
documents).  Pages are classified, split into documents and each document
is validated and flattened into typed columns, all with built-in functions
on the executors.

Missing and null are kept apart: each document is parsed into a map from
key to the raw JSON text of its value, so a missing key (absent from the
map) gets its default ('' for text, 0 for numbers, {} for history) while an
explicit null stays NULL, or rejects the document where a value is required.

Spark's JSON functions write numbers anew (2200.50 becomes 2200.5), so numbers
are turned into marked texts before a body is parsed, and keep their spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALE_FEEDS = ("sale_active", "sale_inactive")
RENT_FEEDS = ("rent_active", "rent_inactive")
FOR_SALE = "FOR SALE"
RENT = "RENT"

NO_DATA_MESSAGE = "No Data available in this city"


@dataclass(frozen=True)
class Field:
    key: str        # JSON key in the document
    column: str     # column name in the raw table
    kind: str       # text, double, long, date, object, history


# Document fields in document key order (the order rejection reasons follow).
DOCUMENT_FIELDS: tuple[Field, ...] = (
    Field("id", "id", "id"),
    Field("formattedAddress", "formatted_address", "text"),
    Field("addressLine1", "address_line1", "text"),
    Field("addressLine2", "address_line2", "text_null_sentinel"),
    Field("city", "city", "text"),
    Field("state", "state", "text"),
    Field("zipCode", "zip_code", "text"),
    Field("county", "county", "text"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("propertyType", "property_type", "text"),
    Field("bedrooms", "bedrooms", "long"),
    Field("bathrooms", "bathrooms", "double"),
    Field("squareFootage", "square_footage", "long"),
    Field("lotSize", "lot_size", "long"),
    Field("yearBuilt", "year_built", "long"),
    Field("hoa", "hoa_fee", "object"),
    Field("status", "status", "text"),
    Field("price", "price", "double"),
    Field("listingType", "listing_type", "text"),
    Field("listedDate", "listed_date", "date"),
    Field("removedDate", "removed_date", "date"),
    Field("createdDate", "created_date", "date"),
    Field("lastSeenDate", "last_seen_date", "date"),
    Field("daysOnMarket", "days_on_market", "long"),
    Field("mlsName", "mls_name", "text"),
    Field("mlsNumber", "mls_number", "text"),
    Field("listingAgent", "listing_agent", "object"),
    Field("listingOffice", "listing_office", "object"),
    Field("history", "history", "history"),
)

# Nested objects of a document.
NESTED_OBJECTS = ("hoa", "listingAgent", "listingOffice")

# Sub-fields of the contact objects.
CONTACT_FIELDS = ("name", "phone", "email", "website")

# The text that stands for NULL in address line 2 and the dates.
NULL_SENTINEL = "Null"

_MAP = "map<string,string>"

# Stands before the text of a number while a body is parsed (a private-use character).
_NUMBER_MARK = "\ue000"
# Follows the body while it is parsed, so that text after the array's end is noticed.
_END_MARK = "\ue001"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[\s,\]}])"
# Spark would otherwise also take texts in single quotes and NaN, which JSON does not know.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _mark_numbers(body: Column) -> Column:
    """Turn every number outside quoted text into a marked text, up to the first that JSON does not allow."""
    return F.regexp_replace(body, rf'\G((?:[^"0-9-]++|{_QUOTED})*+)({_NUMBER})', f'$1"{_NUMBER_MARK}$2"')


def array_elements(body: Column) -> Column:
    """The elements of a text that is one valid JSON array, as JSON texts with marked numbers; else NULL."""
    parts = F.from_json(F.concat(F.lit("["), _mark_numbers(body), F.lit(f',["{_END_MARK}"]]')), "array<array<string>>", _STRICT)
    return F.when((F.size(parts) == 2) & (parts[1][0] == _END_MARK), parts[0])


def _unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_NUMBER_MARK}([0-9.eE+-]++)"?', "$1")


def market_of_feed(feed: Column) -> Column:
    return F.when(feed.isin(*SALE_FEEDS), F.lit(FOR_SALE)).when(feed.isin(*RENT_FEEDS), F.lit(RENT))


# ---------------------------------------------------------------- pages

def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id (rows with the same page_id are copies).

    Page bodies are large, so only those of repeated pages are shuffled: the ids that
    occur more than once are found first and split the pages into two parts.
    """
    from homemart.operators.checks import bounded_broadcast

    repeated = bounded_broadcast(pages.groupBy("page_id").count().where("count > 1").select("page_id"))
    return (pages.join(repeated, "page_id", "left_anti")
            .union(pages.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"])).select(*pages.columns))


def classify_pages(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct page_id with its outcome, document count and document texts.

    data: status 200 and a non-empty JSON array; exhausted: 200 and ``[]``;
    malformed: 200 but not a JSON array (for example cut off mid-document);
    error: any other status.  ``distinct=False`` skips de-duplication for
    pages already known to be distinct.
    """
    p = distinct_pages(pages) if distinct else pages
    answered = F.col("http_status") == 200
    texts = F.col("document_texts")
    outcome = (F.when(~answered, "error").when(texts.isNull(), "malformed")
               .when(F.size(texts) == 0, "exhausted").otherwise("data"))
    return (p.withColumn("document_texts", F.when(answered, array_elements(F.col("body"))))
            .withColumn("outcome", outcome)
            .withColumn("documents", F.when(texts.isNotNull(), F.size(texts).cast("bigint"))))


def error_body() -> Column:
    """The body of a failed request, the error text an audit row reports; NULL for answered ones."""
    return F.when(F.col("http_status") != 200, F.col("body"))


def page_summary(classified: DataFrame) -> DataFrame:
    """Classified pages without the bodies of answered requests.

    Only failed requests (status other than 200) keep their body, the error
    text an audit row reports.
    """
    return classified.drop("document_texts").withColumn("body", error_body())


def page_documents(classified: DataFrame, with_pages: bool = False) -> DataFrame:
    """One row per document of usable pages, with its 0-based position in the body.

    Each document is parsed once, inside the generator, into a map from key
    to raw JSON text (``_m``) and maps of its three nested objects
    (``_o_hoa``, ``_o_listingAgent``, ``_o_listingOffice``).  As generator
    outputs they are plain columns, so filters on values derived from them
    (such as acceptance) never re-parse the document.  Other pages have no
    document texts; they leave one empty row each, dropped after the generator,
    as a filter before it would parse the bodies a second time.  The page's requested
    city is kept as ``request_city``; ``city`` is left for the document's own
    value.

    ``with_pages=True`` also keeps the pages without documents, and gives the first row of
    every page its summary (see ``page_summary``) as ``page``.
    """
    def values(marked: Column) -> Column:
        return F.transform_values(marked, lambda _, text: _unmark_numbers(text))

    parsed = F.transform(F.col("document_texts"), lambda d, i: F.struct(
        i.alias("position"), d.alias("doc"), F.from_json(d, _MAP).alias("_m")))
    nested = F.transform(parsed, lambda x: F.struct(
        x["position"].alias("position"), x["doc"].alias("doc"), values(x["_m"]).alias("_m"),
        *[values(F.from_json(x["_m"][k], _MAP)).alias(f"_o_{k}") for k in NESTED_OBJECTS]))
    columns = ["page_id", "feed", F.col("city").alias("request_city"), "page_offset", "fetched_at"]
    position = F.col("position")
    if with_pages:
        summary = F.struct(*page_summary(classified).columns).alias("page")
        pages = classified.withColumn("body", error_body())
        documents = (pages.select(*columns, summary, F.inline_outer(nested))
                     .withColumn("page", F.when(position.isNull() | (position == 0), F.col("page"))))
    else:
        documents = classified.select(*columns, F.inline_outer(nested)).where(position.isNotNull())
    return documents.withColumn("doc", _unmark_numbers(F.col("doc")))


# ---------------------------------------------------------------- values

def _present(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def truncate_toward_zero(x: Column) -> Column:
    """Drop the fraction of a double, keeping it a double (no integer overflow)."""
    return x - x % 1


def fingerprint(m: Column) -> Column:
    """MD5 of agent name, status, price, days on market and last seen date, as sent.

    All five are read as top-level keys.  Feeds name the agent inside
    ``listingAgent`` instead, so that part is normally empty, and a new agent alone
    is no change of the listing.  A missing key gives an empty part, an explicit
    null the text ``None``.
    """
    def part(key: str) -> Column:
        return F.when(~_present(m, key), F.lit("")).otherwise(F.coalesce(m[key], F.lit("None")))

    keys = ("listing_agent_name", "status", "price", "daysOnMarket", "lastSeenDate")
    return F.md5(F.concat_ws("|", *[part(k) for k in keys]))


def spaced_json(text: Column) -> Column:
    """Compact JSON text with a blank after every colon and comma outside quoted text.

    Parsing drops the blanks with which the feeds send objects and the raw tables
    store them.
    """
    return F.regexp_replace(text, rf'\G((?:[^":,]++|{_QUOTED})*+)([:,])', "$1$2 ")


# ---------------------------------------------------------------- flatten

# Fields that can reject a document, in document key order, with their kind.
CHECKED_FIELDS = tuple((f.key, f.kind) for f in DOCUMENT_FIELDS if f.kind in ("id", "double", "long", "date", "object"))


def _numeric(text: Column) -> Column:
    """Whether a text is a decimal number; a cast alone would also take type suffixes such as ``12d``."""
    return text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$") & text.try_cast("double").isNotNull()


def rejection_reason(m: Column, hoa: Column, sparse_area: Column) -> Column:
    """The first failing field of a document as '<field>:<problem>', or NULL if it is valid.

    Checked field by field over the list of checked fields (one small
    expression applied to each), so the validation does not grow with the
    number of fields.
    """
    checks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(t).alias("t")) for k, t in CHECKED_FIELDS])

    def problem(f):
        k, t = f["k"], f["t"]
        present = F.coalesce(F.map_contains_key(m, k), F.lit(False))
        raw = F.try_element_at(m, k)
        area_blank = sparse_area & (k == "squareFootage") & (raw.isNull() | (F.trim(raw) == ""))
        numeric = t.isin("double", "long")
        fee_present = F.coalesce(F.map_contains_key(hoa, F.lit("fee")), F.lit(False))
        fee = F.try_element_at(hoa, F.lit("fee"))
        return (F.when((t == "id") & (m.isNull() | ~present | raw.isNull() | (raw == "")), F.lit("id:missing id"))
                .when(numeric & present & raw.isNull() & ~area_blank, F.concat(k, F.lit(":null")))
                .when(numeric & present & raw.isNotNull() & ~_numeric(raw) & ~area_blank,
                      F.concat(k, F.lit(":not numeric")))
                .when((t == "date") & present & raw.isNotNull() & (raw != NULL_SENTINEL)
                      & raw.try_cast("timestamp_ntz").isNull(), F.concat(k, F.lit(":bad date")))
                .when((t == "object") & present & raw.isNull(), F.concat(k, F.lit(":null object")))
                .when((k == "hoa") & present & fee_present & fee.isNull(), F.lit("hoa:null"))
                .when((k == "hoa") & present & fee_present & ~_numeric(fee),
                      F.lit("hoa:not numeric")))

    found = F.filter(F.transform(checks, problem), lambda x: x.isNotNull())
    return F.try_element_at(found, F.lit(1))


def flatten_documents(docs: DataFrame, sparse_area_feeds: tuple[str, ...] = ()) -> DataFrame:
    """Validate and type every document; keeps the input columns and adds the raw-table columns.

    Documents of the sale feeds get bathrooms, HOA fee and price truncated toward
    zero and no office website.  In ``sparse_area_feeds`` a null or empty square footage
    becomes 0 instead of rejecting the document.  Adds ``accepted`` and
    ``reason`` (the first failing field in document key order).
    """
    m = F.col("_m")
    sale = F.col("feed").isin(*SALE_FEEDS)
    cols: dict[str, Column] = {}
    sparse_area = F.col("feed").isin(*sparse_area_feeds) if sparse_area_feeds else F.lit(False)

    for f in DOCUMENT_FIELDS:
        present = _present(m, f.key)
        raw = m[f.key]
        if f.kind == "id":
            cols["id"] = F.when(present, raw)
        elif f.kind in ("text", "text_null_sentinel"):
            v = F.when(~present, F.lit("")).otherwise(raw)
            if f.kind == "text_null_sentinel":
                v = F.when(v == NULL_SENTINEL, F.lit(None).cast("string")).otherwise(v)
            cols[f.column] = v
        elif f.kind in ("double", "long"):
            num = raw.try_cast("double")
            if f.key == "squareFootage":
                blank = raw.isNull() | (F.trim(raw) == "")
                num = F.when(sparse_area & present & blank, F.lit(0.0)).otherwise(num)
            value = F.when(~present, F.lit(0.0)).otherwise(num)
            if f.kind == "long":
                value = truncate_toward_zero(value).try_cast("bigint")
            elif f.key in ("bathrooms", "price"):
                value = F.when(sale, truncate_toward_zero(value)).otherwise(value)
            cols[f.column] = value
        elif f.kind == "date":
            text = F.when(~present, F.lit("")).otherwise(raw)
            blank = text.isNull() | (text == NULL_SENTINEL) | (text == "")
            ts = text.try_cast("timestamp_ntz")
            cols[f.column] = F.when(blank, F.lit(None).cast("timestamp_ntz")).otherwise(ts)
        elif f.kind == "object":
            null_obj = present & raw.isNull()
            sub = F.col(f"_o_{f.key}")
            if f.key == "hoa":
                fee_present = _present(sub, "fee")
                fee_raw = sub["fee"]
                fee = fee_raw.try_cast("double")
                fee_val = F.when(null_obj, F.lit(None).cast("double")) \
                    .when(~present | ~fee_present, F.lit(0.0)).otherwise(fee)
                cols["hoa_fee"] = F.when(sale, truncate_toward_zero(fee_val)).otherwise(fee_val)
            else:
                for s in CONTACT_FIELDS:
                    v = F.when(null_obj, F.lit(None).cast("string")) \
                        .when(~present | ~_present(sub, s), F.lit("")).otherwise(sub[s])
                    cols[f"{f.column}_{s}"] = F.when(~sale, v) if (f.key, s) == ("listingOffice", "website") else v
        elif f.kind == "history":
            text = F.when(~present, F.lit("{}")).when(raw.isNull(), F.lit("null")).otherwise(raw)
            cols["history"] = text
    reason = rejection_reason(m, F.col("_o_hoa"), sparse_area)
    kept = [c for c in docs.columns if c != "_m" and not c.startswith("_o_")]
    out = docs.select(*kept, *[c.alias(n) for n, c in cols.items()],
                       fingerprint(m).alias("hash_value"),
                       reason.alias("reason"))
    return out.withColumn("accepted", F.col("reason").isNull())
