"""Scoring operators: decode category scores, map entity spans, validate and answer requests.

Requests are parsed with Spark's VARIANT type, so field types can be checked
exactly (a number is not accepted where a string is required) without any
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.labels import rounded_above
from corpusmill.functions.text import json_object

# Request languages the scoring service accepts.
LANGUAGES = ["cs", "en", "fr", "hu", "it", "nl", "pl", "ro", "sk"]

# Predicted entity labels and the names they are reported under.
ENTITY_NAMES = {"INGREDIENT": "ingredients", "ALLERGEN": "allergens"}

def top_entry_first_in_order(cats: Column) -> Column:
    """The map entry with the highest score; ties go to the entry stored first."""
    entries = F.map_entries(cats)
    init = F.get(entries, 0)
    return F.aggregate(entries, init, lambda acc, e: F.when(e["value"] > acc["value"], e).otherwise(acc))


def top_entry_smallest_key(cats: Column) -> Column:
    """The map entry with the highest score; ties go to the smallest key."""
    entries = F.map_entries(cats)
    init = F.get(entries, 0)
    return F.aggregate(entries, init, lambda acc, e: F.when(
        (e["value"] > acc["value"]) | ((e["value"] == acc["value"]) & (e["key"] < acc["key"])), e).otherwise(acc))


def decode_categories(cats: Column, threshold: str = "0.50") -> tuple[Column, Column]:
    """``(multiclass, multilabel)``: the top label, and every label whose score rounded
    to two decimals (half to even, exact binary value) exceeds ``threshold``; lower case."""
    top = top_entry_first_in_order(cats)
    entries = F.map_entries(cats)
    multilabel = F.transform(F.filter(entries, lambda e: rounded_above(e["value"], threshold)),
                             lambda e: F.lower(e["key"]))
    return F.lower(top["key"]), multilabel


def span_in_text(span: Column, text: Column) -> Column:
    return (span["start"] >= 0) & (span["start"] <= span["end"]) & (span["end"] <= F.length(text))


def span_texts(spans: Column, text: Column, labels: list[str]) -> Column:
    """Substrings of the spans carrying one of ``labels``, in span order; spans outside the text skipped."""
    kept = F.filter(F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,label:string>>")),
                    lambda s: s["label"].isin(labels) & span_in_text(s, text))
    return F.transform(kept, lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"]))


def map_entities(spans: Column, text: Column, mapping: dict[str, str] | None = None) -> Column:
    """Map every mapped entity name to the texts of its spans; names without spans map to []."""
    mapping = mapping or ENTITY_NAMES
    names: dict[str, list[str]] = {}
    for label, name in mapping.items():
        names.setdefault(name, []).append(label)
    pairs = []
    for name, labels in names.items():
        pairs += [F.lit(name), span_texts(spans, text, labels)]
    return F.create_map(*pairs)


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


REQUEST_FIELDS = ["accountId", "externalUid", "texts", "translatorLanguageCode"]


def field_error(name: str, value: Column, rules: list[tuple[Column, str, str]]) -> Column:
    """What is wrong with a request field: the first broken of ``rules`` (condition, type, message), else null."""
    out = None
    for broken, kind, message in [(value.isNull(), "missing", "Field required"), *rules]:
        error = F.struct(F.lit(kind).alias("type"), F.array(F.lit(name)).alias("loc"), F.lit(message).alias("msg"),
                         value.alias("input"))
        out = F.when(broken, error) if out is None else out.when(broken, error)
    return out


def validate_requests(df: DataFrame, body_col: str = "body", languages: list[str] | None = None) -> DataFrame:
    """Add ``valid``, ``code``, ``errors``, ``error_details`` and the four request fields.

    A body that is not a JSON object gets code 0.  Otherwise each broken rule is
    one error named after its field, and any error gives code 1: ``accountId`` and
    ``externalUid`` must be non-empty strings, ``translatorLanguageCode`` one of the
    supported languages, ``texts`` a non-empty list of non-empty strings.  Rejected
    rows carry nulls in the four fields.  ``error_details`` is a JSON list of the
    errors with type, place, message and the value as it was sent.
    """
    languages = languages or LANGUAGES
    # Each step is a column of its own, so that a body is parsed once.
    parsed = df.withColumn("_doc", json_object(F.col(body_col)))
    parsed = parsed.withColumn("_sent", F.struct(*(F.try_variant_get("_doc", F.lit(f"$.{f}"), "variant").alias(f) for f in REQUEST_FIELDS)))
    sent = {f: F.col(f"_sent.{f}") for f in REQUEST_FIELDS}
    string_of = lambda f: F.when(_type_of(sent[f]) == "STRING", F.try_variant_get(sent[f], F.lit("$"), "string"))
    items = F.when(_type_of(sent["texts"]).startswith("ARRAY"), F.try_variant_get(sent["texts"], F.lit("$"), "array<variant>"))
    typed = parsed.withColumn("_f", F.struct(
        string_of("accountId").alias("account_id"), string_of("externalUid").alias("external_uid"),
        string_of("translatorLanguageCode").alias("language"),
        F.transform(items, lambda e: F.when(_type_of(e) == "STRING", F.try_variant_get(e, F.lit("$"), "string"))).alias("texts")))

    def text_rules(column: str) -> list[tuple[Column, str, str]]:
        return [(F.col(column).isNull(), "string_type", "Input should be a valid string"),
                (F.col(column) == "", "string_too_short", "String should have at least 1 character")]

    rules = {
        "accountId": text_rules("_f.account_id"),
        "externalUid": text_rules("_f.external_uid"),
        "texts": [(F.col("_f.texts").isNull(), "list_type", "Input should be a valid list"),
                  (F.size("_f.texts") == 0, "too_short", "List should have at least 1 item"),
                  (F.exists("_f.texts", lambda t: t.isNull() | (t == "")), "string_type",
                   "Every item should be a string of at least 1 character")],
        "translatorLanguageCode": [(~F.coalesce(F.col("_f.language").isin(languages), F.lit(False)), "literal_error",
                                    "Input should be one of " + ", ".join(languages))],
    }
    found = F.filter(F.array(*(field_error(f, sent[f], rules[f]) for f in REQUEST_FIELDS)), lambda e: e.isNotNull())
    checked = typed.withColumn("_errors", F.when(F.col("_doc").isNotNull(), found))
    checked = checked.withColumn("valid", F.coalesce(F.size("_errors") == 0, F.lit(False)) & F.col("_doc").isNotNull())
    return checked.select(
        *df.columns,
        "valid",
        F.when(F.col("_doc").isNull(), 0).when(~F.col("valid"), 1).cast("int").alias("code"),
        F.coalesce(F.transform("_errors", lambda e: e["loc"][0]), F.array().cast("array<string>")).alias("errors"),
        F.when(~F.col("valid") & F.col("_doc").isNotNull(), F.to_json("_errors", {"ignoreNullFields": "false"})).alias("error_details"),
        *(F.when(F.col("valid"), F.col(f"_f.{c}")).alias(c) for c in ("account_id", "external_uid", "language", "texts")),
    )


def request_language(body: Column) -> Column:
    """``translatorLanguageCode`` as given when the body is a JSON object holding it as a string."""
    v = json_object(body)
    sub = F.try_variant_get(v, "$.translatorLanguageCode", "variant")
    return F.when((_type_of(sub) == "STRING"), F.try_variant_get(v, "$.translatorLanguageCode", "string"))
