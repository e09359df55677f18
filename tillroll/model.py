"""Definitions of the five warehouse tables: their columns, source JSON fields and keys.

    dim_users <- fact_receipts <- fact_receipt_items -> dim_items -> dim_brands

Loads, domain checks, key checks and deletes are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import StructField, StructType

from tillroll.functions.forms import (
    BOOLEAN,
    FLAG,
    ID,
    INTEGER,
    REFERENCE_ID,
    MONEY,
    TEXT,
    TIMESTAMP,
    FieldType,
    text,
)


@dataclass(frozen=True)
class Field:
    name: str
    form: FieldType
    member: str | None = None  # source JSON field; None for derived key columns
    default: str = (
        "NULL"  # SQL default for a missing field; not applied to an explicit JSON null
    )
    required: bool = False  # whether a missing field is a validation error


@dataclass(frozen=True)
class Table:
    name: str
    export: str  # the raw export that the table is loaded from
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ("_id",)  # independent unique keys, not a composite key

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def fed_fields(self) -> tuple[Field, ...]:
        """The fields that are parsed from the source JSON."""
        return tuple(field for field in self.fields if field.member)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.form.data_type) for f in self.fields])


@dataclass(frozen=True)
class ForeignKey:
    child: Table
    column: str  # nullable reference to the parent's _id
    parent: Table
    on_delete: Literal["cascade", "set_null"]


USERS = Table(
    "dim_users",
    "user_export",
    (
        Field("_id", ID),
        Field("state", text(2), "state"),
        Field("createddate", TIMESTAMP, "createdDate"),
        Field("lastlogin", TIMESTAMP, "lastLogin"),
        Field(
            "role",
            text(20, nullable=False, upper_case=True),
            "role",
            default="'CONSUMER'",
        ),
        Field("active", BOOLEAN, "active", default="false"),
        Field("sign_up_source", TEXT, "signUpSource"),
    ),
)

BRANDS = Table(
    "dim_brands",
    "brand_export",
    (
        Field("_id", ID),
        Field("barcode", text(50), "barcode", required=True),
        Field("brand_code", text(50), "brandCode"),
        Field("category", text(100), "category"),
        Field("category_code", text(50), "categoryCode"),
        Field("cpg", REFERENCE_ID, "cpg"),
        Field("top_brand", BOOLEAN, "topBrand", default="false"),
        Field("name", text(100, nullable=False), "name", required=True),
    ),
    unique=("_id", "barcode"),
)

ITEMS = Table(
    "dim_items",
    "receipt_export",
    (
        Field("_id", TEXT),
        Field("barcode", text(50), "barcode"),
        Field("description", TEXT, "description", default="'UNKNOWN'"),
        Field("category", TEXT, "category"),
        Field("brand_id", ID),
    ),
    unique=("_id", "barcode"),
)

RECEIPTS = Table(
    "fact_receipts",
    "receipt_export",
    (
        Field("_id", ID),
        Field("user_id", ID, "userId"),
        Field("purchase_date", TIMESTAMP, "purchaseDate"),
        Field("date_scanned", TIMESTAMP, "dateScanned"),
        Field("create_date", TIMESTAMP, "createDate"),
        Field("modify_date", TIMESTAMP, "modifyDate"),
        Field("finished_date", TIMESTAMP, "finishedDate"),
        Field("points_awarded_date", TIMESTAMP, "pointsAwardedDate"),
        Field("points_earned", MONEY, "pointsEarned", default="0"),
        Field("bonus_points_earned", INTEGER, "bonusPointsEarned", default="0"),
        Field("bonus_points_reason", TEXT, "bonusPointsEarnedReason"),
        Field("purchased_item_count", INTEGER, "purchasedItemCount", default="0"),
        Field("total_spent", MONEY, "totalSpent", default="0"),
        Field("rewards_receipt_status", TEXT, "rewardsReceiptStatus"),
    ),
)

LINES = Table(
    "fact_receipt_items",
    "receipt_export",
    (
        Field("_id", TEXT),
        Field("receipt_id", ID),
        Field("item_id", TEXT),
        Field("final_price", MONEY, "finalPrice", default="0"),
        Field("item_price", MONEY, "itemPrice", default="0"),
        Field("quantity_purchased", INTEGER, "quantityPurchased", default="1"),
        Field("user_flagged_barcode", text(50), "userFlaggedBarcode"),
        Field("user_flagged_new_item", FLAG, "userFlaggedNewItem", default="false"),
        Field("user_flagged_price", MONEY, "userFlaggedPrice"),
        Field("user_flagged_quantity", INTEGER, "userFlaggedQuantity", default="1"),
        Field("needs_review", FLAG, "needsReview", default="false"),
        Field("rewards_group", TEXT, "rewardsGroup"),
        Field("rewards_product_partner_id", ID, "rewardsProductPartnerId"),
    ),
)

# In dependency order: parent tables come before their children.
TABLES = {table.name: table for table in (USERS, BRANDS, ITEMS, RECEIPTS, LINES)}

# Tables with one row per source document, one for each of the three exports.
DOCUMENT_TABLES = (USERS, BRANDS, RECEIPTS)

RECEIPT_USER = ForeignKey(RECEIPTS, "user_id", USERS, "cascade")
FOREIGN_KEYS = (
    RECEIPT_USER,
    ForeignKey(ITEMS, "brand_id", BRANDS, "set_null"),
    ForeignKey(LINES, "receipt_id", RECEIPTS, "cascade"),
    ForeignKey(LINES, "item_id", ITEMS, "cascade"),
)

# Lookup keys for each fact table. Its data files are sorted by the first key.
FACT_KEYS = {RECEIPTS.name: ("_id", "user_id"), LINES.name: ("receipt_id", "item_id")}
MONEY_COLUMNS = {RECEIPTS: "total_spent", LINES: "final_price"}

# Audit tables that record the input excluded from each load.
QUARANTINE, SKIPPED, MENDED = LOAD_RECORDS = (
    "quarantine",
    "skipped_documents",
    "mended_lines",
)

# The receipt's JSON array of line items, and the field that links a line item to a brand.
ITEM_LIST = "rewardsReceiptItemList"
ENTRY_BRAND_CODE_FIELD = Field("brand_code", TEXT, "brandCode")

# Final receipt statuses. The source has no "accepted" status, so FINISHED is used instead.
ACCEPTED = "FINISHED"
REJECTED = "REJECTED"

EXPORT_SCHEMA = "line_no bigint, delivered_on date, raw_line string"

IMPORTED_FILES = "imported_files"
CORRECTION_TABLES = {
    USERS: "user_mends",
    BRANDS: "brand_mends",
    RECEIPTS: "receipt_mends",
}

INPUT_SCHEMAS = {
    **{table.export: EXPORT_SCHEMA for table in DOCUMENT_TABLES},
    **dict.fromkeys(
        CORRECTION_TABLES.values(), "mend_id bigint, line_no bigint, raw_line string"
    ),
    IMPORTED_FILES: (
        "export_name string, delivered_on date, file string, stamp string, lines bigint, "
        "digest bigint"
    ),
    "brand_code_history": (
        "brand_code string, brand_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "barcode_catalog": (
        "barcode string, brand_code string, provider string, listed_at timestamp_ntz"
    ),
    "delete_requests": (
        "request_id bigint, entity string, target_id string, requested_at timestamp_ntz"
    ),
}
