"""Deduplication and validation rules that select the rows to load. Nothing here modifies a table.

All rules keep the first occurrence of a record in input order. If it is rejected, a later
duplicate never replaces it. Existing rows are never updated. Source ids that differ only in their
last digits collide on the same short id, in which case the first occurrence is also kept.

The ``validate_*`` functions return deduplicated records with a ``refusal`` column: the first
applicable rejection reason, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import scan_month
from tillroll.functions.ids import deterministic_uuid
from tillroll.model import BRANDS, ITEMS, LINES, USERS
from tillroll.operators.dedup import deduplicate_on_either_key, first_per_key
from tillroll.operators.joins import flag_present, lookup
from tillroll.scratch import Materializer, materialize
from tillroll.sources.exports import LINE_COLUMNS, has_violation, has_id, is_valid


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the first document per ``full_id``, valid or not, dropping documents without an id."""
    keyed = documents.filter(has_id()).drop("raw_line", "faults")
    return first_per_key(keyed, ["full_id"], "line_no")


def flag_orphans(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Add an ``orphan`` flag, true when a receipt's non-null ``user_id`` isn't in ``users``."""
    flagged = flag_present(receipts, "user_id", users.select("_id"), "known_user")
    is_orphan = F.isnotnull("user_id") & ~F.col("known_user")
    return flagged.withColumn("orphan", is_orphan).drop("known_user")


def select_valid_receipts(
    documents: DataFrame, users: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated, valid receipts with ``user_id``, ``columns`` and an ``orphan`` flag."""
    required_columns = dict.fromkeys([*LINE_COLUMNS, "user_id", *columns])
    return flag_orphans(
        deduplicate_documents(documents.select(*required_columns)).filter(is_valid()),
        users,
    )


def has_brand_keys() -> Column:
    """Check that a brand document has an id, and a barcode that is a string or null."""
    barcode = BRANDS["barcode"]
    return (
        has_id()
        & ~has_violation(barcode, "missing")
        & ~has_violation(barcode, "wrong_form")
    )


def validate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by id and mark the invalid ones as rejected."""
    return _with_rejection_reason(deduplicate_documents(documents))


def validate_receipts(documents: DataFrame, users: DataFrame) -> DataFrame:
    """Like ``validate_by_id``, but also reject orphan receipts. A null ``user_id`` is accepted."""
    return _with_rejection_reason(
        flag_orphans(deduplicate_documents(documents), users), "orphan"
    )


def first_brands(
    documents: DataFrame, per_delivery: bool = False, keep: Materializer = materialize
) -> DataFrame:
    """Deduplicate brands, dropping any that share an id or barcode with an earlier retained one."""
    scope_columns = ["delivered_on"] if per_delivery else []
    keys = {
        f"{key}_key": F.to_json(F.struct(*scope_columns, key))
        for key in ("full_id", "barcode")
    }
    keyed = documents.filter(has_brand_keys()).withColumns(keys)
    return deduplicate_on_either_key(keyed, tuple(keys), "line_no", keep=keep).drop(
        *keys
    )


def validate_brands(deduplicated: DataFrame, brands: DataFrame) -> DataFrame:
    """Mark ``first_brands`` rows as rejected if invalid or if their id or barcode already exists."""
    deduplicated = flag_present(deduplicated, "_id", brands.select("_id"), "stored")
    deduplicated = flag_present(
        deduplicated, "barcode", brands.select("barcode").distinct(), "barcode_taken"
    )
    return _with_rejection_reason(deduplicated, "stored", "barcode_taken")


def _with_rejection_reason(documents: DataFrame, *flags: str) -> DataFrame:
    rejection_reason = F.when(~is_valid(), "invalid")
    for flag in flags:
        rejection_reason = rejection_reason.when(F.col(flag), flag)
    return documents.withColumn("refusal", rejection_reason)


def select_new_rows(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows to insert: the first accepted document per short id not in ``existing``.

    The result has the table's columns plus ``line_no``.
    """
    accepted = validated.filter(F.isnull("refusal")).select(
        "line_no", *existing.columns
    )
    return first_per_key(accepted, ["_id"], "line_no").join(existing, "_id", "anti")


def select_new_receipts(validated: DataFrame, receipts: DataFrame) -> DataFrame:
    """Like ``select_new_rows``, but also add the ``scan_month`` partition column."""
    return select_new_rows(validated, receipts).select("*", scan_month())


def build_placeholder_users(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Build a row for each unknown user in ``receipts``, with the default role and null fields."""
    null_columns = {
        f.name: F.lit(None).cast(f.form.data_type) for f in USERS.fed_fields
    }
    missing_ids = (
        receipts.selectExpr("user_id AS _id")
        .dropna()
        .distinct()
        .join(users, "_id", "anti")
    )
    return missing_ids.withColumns(
        {**null_columns, "role": F.expr(USERS["role"].default)}
    )


def build_brand_code_lookup(brands: DataFrame) -> DataFrame:
    """Map each ``brand_code`` to a ``brand_id``, using the smallest id when brands share a code."""
    brands_with_code = brands.filter(F.isnotnull("brand_code"))
    return brands_with_code.groupBy("brand_code").agg(F.min("_id").alias("brand_id"))


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per barcode across all documents, including those that aren't loaded."""
    metadata_columns = (
        "line_no",
        "delivered_on",
        "position",
        "item_faults",
        "raw_entry",
    )
    item_entries = entries.select(
        *metadata_columns, "brand_code", *(field.name for field in ITEMS.fed_fields)
    )
    return first_per_key(item_entries, ["barcode"], "line_no", "position")


def select_new_items(
    deduplicated: DataFrame, items: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build items from valid, deduplicated entries with new barcodes, looking up brands by code."""
    new_entries = deduplicated.filter(F.isnull("item_faults")).join(
        items, "barcode", "anti"
    )
    enriched = lookup(new_entries, build_brand_code_lookup(brands), "brand_code")
    item_id = deterministic_uuid(F.lit(ITEMS.name), "barcode")
    return enriched.withColumn("_id", item_id).select(ITEMS.columns)


def select_new_lines(
    entries: DataFrame, receipts: DataFrame, items: DataFrame, run_id: str
) -> DataFrame:
    """Build a line for each valid entry whose receipt exists, including in duplicate documents.

    The result has the table's columns plus ``scan_month``, ``line_no``, ``position`` and
    ``item_barcode``. Ids are derived from ``line_no``, ``position`` and ``run_id``, so ``run_id``
    must be unique per run.
    """
    return (
        entries.filter(F.isnull("line_faults"))
        .withColumnRenamed("_id", "receipt_id")
        .join(
            receipts.select(F.col("_id").alias("receipt_id"), scan_month()),
            "receipt_id",
        )
        .transform(
            lookup,
            items.groupBy("barcode").agg(F.min("_id").alias("item_id")),
            "barcode",
        )
        .withColumns(
            {
                "_id": deterministic_uuid(F.lit(run_id), "line_no", "position"),
                "item_barcode": F.when(F.isnotnull("item_id"), F.col("barcode")),
            }
        )
        .select(*LINES.columns, "scan_month", "line_no", "position", "item_barcode")
    )
