"""Re-exports all jobs. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from tillroll.plans.learning.item_labels import (
    predict_item_brand,
    predict_item_category,
)
from tillroll.plans.learning.receipt_risk import (
    predict_receipt_rejection,
    score_receipt_anomalies,
)
from tillroll.plans.learning.recommendations import recommend_brands
from tillroll.plans.learning.segments import segment_users
from tillroll.plans.loading.brand_history import track_brand_history
from tillroll.plans.loading.gate import strict_load_check
from tillroll.plans.loading.intake import quarantine_malformed_lines
from tillroll.plans.loading.mends import reload_mended_lines
from tillroll.plans.loading.merges import upsert_latest_receipts, upsert_user_logins
from tillroll.plans.loading.orphans import (
    admit_orphan_receipts,
    orphan_receipts,
    recover_orphan_receipts,
    replay_parked_receipts,
    underreported_spend_by_month,
)
from tillroll.plans.loading.reconciliation import load_reconciliation
from tillroll.plans.loading.single_tables import (
    load_brands,
    load_items,
    load_receipt_items,
    load_receipts,
    load_users,
)
from tillroll.plans.loading.whole_warehouse import (
    build_warehouse,
    load_deliveries_in_order,
    reset_warehouse,
    update_warehouse,
)
from tillroll.plans.marts.brand_months import (
    brand_month_summary,
    refresh_brand_month_summary,
    top_brands_from_summary,
)
from tillroll.plans.marts.compaction import compact_warehouse
from tillroll.plans.marts.layout import (
    index_facts_for_lookup,
    look_up_facts,
    partition_facts,
)
from tillroll.plans.marts.wide_tables import category_spend_rollup, receipt_line_mart
from tillroll.plans.quality.audit import (
    quality_alerts,
    quality_audit,
    review_missing_logins,
)
from tillroll.plans.quality.brand_links import (
    approx_frequent_unlinked_barcodes,
    barcode_conflicts,
    brand_code_match_report,
    brand_link_coverage,
)
from tillroll.plans.quality.columns import (
    profile_warehouse_columns,
    sampled_missing_value_audit,
)
from tillroll.plans.quality.export_values import check_domains, profile_export_fields
from tillroll.plans.quality.keys import (
    check_foreign_keys,
    check_unique_keys,
    key_violations,
    short_id_collisions,
)
from tillroll.plans.quality.lines import flagged_item_review_queue, item_price_outliers
from tillroll.plans.quality.receipts import (
    check_receipt_timeline,
    duplicate_scans,
    flag_scan_lag,
    reconcile_receipt_totals,
)
from tillroll.plans.repair.backfills import (
    backfill_brand_codes,
    backfill_item_brands,
    relink_items_from_receipts,
    repair_brand_links,
)
from tillroll.plans.repair.brand_codes import (
    resolve_brand_codes_as_of,
    suggest_brands_for_unknown_codes,
)
from tillroll.plans.repair.deletes import cascade_delete, detach_deleted_brands
from tillroll.plans.repair.descriptions import (
    link_items_by_description,
    nearest_branded_item,
)
from tillroll.plans.repair.enriched_receipts import add_brand_ids_to_receipts
from tillroll.plans.repair.identities import (
    apply_barcode_corrections,
    brand_duplicate_groups,
    merge_duplicate_brands,
    resolve_barcode_corrections,
)
from tillroll.plans.repair.reloaded_lines import remove_reloaded_lines
from tillroll.plans.reports.answers import business_answers, exports_to_answers
from tillroll.plans.reports.baskets import brand_pair_affinity, frequent_brand_sets
from tillroll.plans.reports.brand_rankings import (
    brand_rank_change,
    monthly_top_brands_without_late_scans,
    top_brands_latest_month,
    top_brands_previous_month,
)
from tillroll.plans.reports.estimates import (
    approx_brand_reach,
    approx_receipt_quantiles,
)
from tillroll.plans.reports.receipt_status import avg_spend_by_status, items_by_status
from tillroll.plans.reports.shoppers import (
    signup_cohort_activity,
    top_brands_by_cohort_spend,
    top_brands_by_cohort_transactions,
    user_points_ledger,
)
from tillroll.streaming.receipts import (
    stream_load_receipts,
    stream_match_receipts_to_users,
    stream_receipt_status,
)
from tillroll.streaming.totals import (
    stream_brand_month_summary,
    stream_daily_spend_by_status,
    stream_quality_alerts,
)

__all__ = [
    "add_brand_ids_to_receipts",
    "admit_orphan_receipts",
    "apply_barcode_corrections",
    "approx_brand_reach",
    "approx_frequent_unlinked_barcodes",
    "approx_receipt_quantiles",
    "avg_spend_by_status",
    "backfill_brand_codes",
    "backfill_item_brands",
    "barcode_conflicts",
    "brand_code_match_report",
    "brand_duplicate_groups",
    "brand_link_coverage",
    "brand_month_summary",
    "brand_pair_affinity",
    "brand_rank_change",
    "build_warehouse",
    "business_answers",
    "cascade_delete",
    "category_spend_rollup",
    "check_domains",
    "check_foreign_keys",
    "check_receipt_timeline",
    "check_unique_keys",
    "compact_warehouse",
    "detach_deleted_brands",
    "duplicate_scans",
    "exports_to_answers",
    "flag_scan_lag",
    "flagged_item_review_queue",
    "frequent_brand_sets",
    "index_facts_for_lookup",
    "item_price_outliers",
    "items_by_status",
    "key_violations",
    "link_items_by_description",
    "load_brands",
    "load_deliveries_in_order",
    "load_items",
    "load_receipt_items",
    "load_receipts",
    "load_reconciliation",
    "load_users",
    "look_up_facts",
    "merge_duplicate_brands",
    "monthly_top_brands_without_late_scans",
    "nearest_branded_item",
    "orphan_receipts",
    "partition_facts",
    "predict_item_brand",
    "predict_item_category",
    "predict_receipt_rejection",
    "profile_export_fields",
    "profile_warehouse_columns",
    "quality_alerts",
    "quality_audit",
    "quarantine_malformed_lines",
    "receipt_line_mart",
    "recommend_brands",
    "reconcile_receipt_totals",
    "recover_orphan_receipts",
    "refresh_brand_month_summary",
    "relink_items_from_receipts",
    "reload_mended_lines",
    "remove_reloaded_lines",
    "repair_brand_links",
    "replay_parked_receipts",
    "reset_warehouse",
    "resolve_barcode_corrections",
    "resolve_brand_codes_as_of",
    "review_missing_logins",
    "sampled_missing_value_audit",
    "score_receipt_anomalies",
    "segment_users",
    "short_id_collisions",
    "signup_cohort_activity",
    "stream_brand_month_summary",
    "stream_daily_spend_by_status",
    "stream_load_receipts",
    "stream_match_receipts_to_users",
    "stream_quality_alerts",
    "stream_receipt_status",
    "strict_load_check",
    "suggest_brands_for_unknown_codes",
    "top_brands_by_cohort_spend",
    "top_brands_by_cohort_transactions",
    "top_brands_from_summary",
    "top_brands_latest_month",
    "top_brands_previous_month",
    "track_brand_history",
    "underreported_spend_by_month",
    "update_warehouse",
    "upsert_latest_receipts",
    "upsert_user_logins",
    "user_points_ledger",
]
