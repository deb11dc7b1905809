"""Strict validation of submitted JSON documents against the document mapping.

The mapping rejects unknown fields at the root and inside each person object, and values
that do not fit a field's type; it accepts a numeric string as a rating and a lone value
where a list belongs. Payloads are parsed once into Spark's VARIANT type and judged with
built-in expressions, so validation runs in the JVM on every executor.
Reasons, first that applies: ``malformed``, ``not_object``, ``unknown_field``, ``wrong_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.operators.documents import DOCUMENT_COLUMNS, document_types
from docsync.operators.json_text import numbers_as_strings, parsed_json

TEXT_FIELDS = ("id", "title", "description")
LIST_FIELDS = ("genres", "directors_names", "actors_names", "writers_names")
PEOPLE_FIELDS = ("directors", "actors", "writers")
PERSON_KEYS = ("id", "name")

# A number in a string; casts would also take Java's suffixes and hexadecimal forms.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def _get(v: Column, path: str) -> Column:
    return F.call_function("variant_get", v, F.lit(path))


def _is_container(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def _is_number(t: Column) -> Column:
    return t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")


def _elements(v: Column) -> Column:
    """A field value as a list of variants: the list itself, or one lone value."""
    as_list = F.call_function("variant_get", v, F.lit("$"), F.lit("array<variant>"))
    return F.when(_type(v).startswith("ARRAY"), as_list).otherwise(F.array(v))


def _keys(v: Column) -> Column:
    return F.json_object_keys(F.to_json(v))


def parse_payloads(submissions: DataFrame) -> DataFrame:
    """Add ``__v``, the payload as VARIANT (null when null or not JSON)."""
    return submissions.withColumn("__v", parsed_json(submissions, "payload"))


def verdict_columns(v: Column, payload: Column) -> list[Column]:
    """(id, valid, reason) for one parsed payload."""
    t = _type(v)
    root_keys = _keys(v)
    unknown_root = F.size(F.array_except(root_keys, F.array(*[F.lit(c) for c in DOCUMENT_COLUMNS]))) > 0
    person_keys = F.array(*[F.lit(k) for k in PERSON_KEYS])

    def unknown_nested(field: str) -> Column:
        return F.coalesce(F.exists(_elements(_get(v, f"$.{field}")), lambda e: _type(e).startswith("OBJECT")
                                   & (F.size(F.array_except(_keys(e), person_keys)) > 0)), F.lit(False))

    unknown = unknown_root
    for f in PEOPLE_FIELDS:
        unknown = unknown | unknown_nested(f)

    def bad_scalar(e: Column) -> Column:
        return F.coalesce(_is_container(_type(e)), F.lit(False))

    wrong = F.lit(False)
    for f in TEXT_FIELDS:
        wrong = wrong | bad_scalar(_get(v, f"$.{f}"))
    rating = _get(v, "$.imdb_rating")
    rt = _type(rating)
    rating_num = F.call_function("try_variant_get", rating, F.lit("$"), F.lit("double"))
    rating_ok = (rating.isNull() | (rt == "VOID") | _is_number(rt)
                 | ((rt == "STRING") & F.call_function("try_variant_get", rating, F.lit("$"), F.lit("string")).rlike(NUMBER)
                    & (F.abs(rating_num) != F.lit(float("inf")))))
    wrong = wrong | ~F.coalesce(rating_ok, F.lit(False))
    for f in LIST_FIELDS:
        wrong = wrong | F.coalesce(F.exists(_elements(_get(v, f"$.{f}")), bad_scalar), F.lit(False))
    for f in PEOPLE_FIELDS:
        def bad_person(e: Column) -> Column:
            et = _type(e)
            not_obj = ~(et.startswith("OBJECT") | (et == "VOID"))
            bad_inner = F.lit(False)
            for k in PERSON_KEYS:
                bad_inner = bad_inner | bad_scalar(_get(e, f"$.{k}"))
            return F.coalesce(not_obj | (et.startswith("OBJECT") & bad_inner), F.lit(False))
        wrong = wrong | F.coalesce(F.exists(_elements(_get(v, f"$.{f}")), bad_person), F.lit(False))

    reason = (F.when(payload.isNull() | v.isNull(), F.lit("malformed"))
              .when(~t.startswith("OBJECT"), F.lit("not_object"))
              .when(unknown, F.lit("unknown_field"))
              .when(wrong, F.lit("wrong_type")))
    id_col = F.when(t.startswith("OBJECT") & (_type(_get(v, "$.id")) == "STRING"),
                    F.call_function("variant_get", v, F.lit("$.id"), F.lit("string")))
    return [id_col.alias("id"), reason.isNull().alias("valid"), reason.alias("reason")]


def validate(submissions: DataFrame) -> DataFrame:
    """Submissions with ``id``, ``valid``, ``reason`` and the parsed payload ``__v``."""
    parsed = parse_payloads(submissions)
    return parsed.select("*", *verdict_columns(F.col("__v"), F.col("payload")))


def verdicts(submissions: DataFrame) -> DataFrame:
    """(submission_id, id, valid, reason) for every submission."""
    return validate(submissions).select("submission_id", "id", "valid", "reason")


def reject_summary(verdict_rows: DataFrame) -> DataFrame:
    """(reason, submissions, documents); reason null stands for valid submissions."""
    return verdict_rows.groupBy("reason").agg(
        F.count("*").alias("submissions"), F.countDistinct("id").alias("documents"))


def _text(e: Column) -> Column:
    """A scalar variant as text: strings as they are, booleans as JSON text."""
    return F.when(_type(e) == "VOID", F.lit(None).cast("string")).when(
        _type(e) == "STRING", F.call_function("variant_get", e, F.lit("$"), F.lit("string"))
    ).otherwise(F.to_json(e))


def _text_list(v: Column) -> Column:
    return F.when(v.isNull() | (_type(v) == "VOID"), F.lit(None).cast("array<string>")).otherwise(
        F.transform(_elements(v), _text))


def _people_list(v: Column) -> Column:
    people = F.transform(_elements(v), lambda e: F.when(
        _type(e).startswith("OBJECT"),
        F.struct(_text(_get(e, "$.id")).alias("id"), _text(_get(e, "$.name")).alias("name"))))
    return F.when(v.isNull() | (_type(v) == "VOID"),
                  F.lit(None).cast("array<struct<id:string,name:string>>")).otherwise(people)


def coerce_documents(valid: DataFrame) -> DataFrame:
    """Valid submissions in the document shape, keeping submission_id and received_at.

    Numbers in text fields keep the form in which they were sent, so an id sent as ``7.10`` stays ``7.10``.
    """
    rating = F.call_function("try_variant_get", _get(F.col("__v"), "$.imdb_rating"), F.lit("$"), F.lit("double"))
    valid = valid.withColumn("__text", numbers_as_strings(F.col("payload")))
    valid = valid.withColumn("__text", parsed_json(valid, "__text"))
    v = F.col("__text")
    cols = {
        "id": _text(_get(v, "$.id")),
        "imdb_rating": rating,
        "title": _text(_get(v, "$.title")),
        "description": _text(_get(v, "$.description")),
    }
    for f in LIST_FIELDS:
        cols[f] = _text_list(_get(v, f"$.{f}"))
    for f in PEOPLE_FIELDS:
        cols[f] = _people_list(_get(v, f"$.{f}"))
    out = valid.select("submission_id", "received_at", *[cols[c].alias(c) for c in DOCUMENT_COLUMNS])
    return out.select("submission_id", "received_at",
                      *[F.col(c).cast(t) for c, t in document_types().items()])


def latest_valid_documents(judged: DataFrame) -> DataFrame:
    """Per document id, the coerced document of its latest valid submission.

    The latest is the greatest (received_at, submission_id); a ``max`` over a struct is
    a partial aggregate, so an id submitted very often is reduced map-side.
    """
    docs = coerce_documents(judged.where(F.col("valid"))).where(F.col("id").isNotNull())
    payload = F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS if c != "id"])
    top = docs.groupBy("id").agg(F.max(F.struct("received_at", "submission_id", payload.alias("d"))).alias("m"))
    return top.select("id", *[F.col(f"m.d.{c}").alias(c) for c in DOCUMENT_COLUMNS if c != "id"])
