"""Declared schemas of the traceability tables.

Every table is flat and all columns are nullable.  Schemas are declared here,
never inferred, so that streams, empty tables and conformed batches all get
the same column order and types.  Column order matters: ties between row
versions are broken by comparing the columns as text in table order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = "timestamp_ntz"
KEY = "decimal(30,0)"
FAB = "decimal(6,0)"


def _ddl(cols: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in cols)


# Columns of the ARRAY stage snapshot, in stored order (30 columns).
ARRAY_COLUMNS: list[tuple[str, str]] = [
    ("create_date", "date"),
    ("create_dtm", TS),
    ("event_dtm", TS),
    ("current_stage", "string"),
    ("tft_chip_id_rrn", KEY),
    ("tft_glass_id", "string"),
    ("tft_sub_sheet_id", "string"),
    ("tft_chip_id", "string"),
    ("array_fab_code", FAB),
    ("array_start_date", TS),
    ("array_comp_dtm", TS),
    ("array_site_id", "string"),
    ("array_chip_type", "string"),
    ("array_wo_id", "string"),
    ("array_lot_id", "string"),
    ("array_product_code", "string"),
    ("array_abbr_no", "string"),
    ("array_model_no", "string"),
    ("array_part_no", "string"),
    ("array_final_grade", "string"),
    ("array_scrap_flag", "string"),
    ("array_shipping_flag", "string"),
    ("array_terminate_flag", "string"),
    ("array_recycle_flag", "string"),
    ("array_input_cancel_flag", "string"),
    ("array_scrap_flag_dtm", TS),
    ("array_shipping_flag_dtm", TS),
    ("array_terminate_flag_dtm", TS),
    ("array_recycle_flag_dtm", TS),
    ("array_input_cancel_flag_dtm", TS),
]

# Columns that the FEOL and BEOL snapshots both add after the ARRAY columns.
_CELL_SHARED: list[tuple[str, str]] = [
    ("mapping_tft_chip_id_rrn", KEY),
    ("array_1st_grade", "string"),
    ("array_input_part_no", "string"),
    ("array_1st_test_time", TS),
    ("array_final_test_time", TS),
    ("array_update_dtm", TS),
    ("array_wh_shipping_dtm", TS),
    ("feol_fab_code", FAB),
    ("feol_start_date", TS),
    ("feol_receive_dtm", TS),
    ("feol_shipping_flag_dtm", TS),
    ("feol_site_id", "string"),
    ("feol_chip_type", "string"),
    ("feol_wo_id", "string"),
    ("feol_batch_id", "string"),
    ("feol_product_code", "string"),
    ("feol_abbr_no", "string"),
    ("feol_model_no", "string"),
    ("feol_part_no", "string"),
    ("feol_shipping_flag", "string"),
    ("prt_fab_code", FAB),
    ("prt_shipping_flag_dtm", TS),
    ("prt_wo_id", "string"),
    ("prt_product_code", "string"),
    ("prt_model_no", "string"),
    ("prt_abbr_no", "string"),
    ("prt_lot_id", "string"),
    ("prt_glass_id", "string"),
    ("prt_chip_id", "string"),
    ("prt_part_no", "string"),
    ("prt_final_grade", "string"),
    ("prt_shipping_flag", "string"),
    ("cell_scrap_flag", "string"),
    ("cell_scrap_flag_dtm", TS),
    ("cell_production_area", "string"),
]

# Columns only the FEOL snapshot has.
_FEOL_ONLY: list[tuple[str, str]] = [
    ("cell_process_type", "string"),
    ("cf_fab_code", FAB),
    ("cf_shipping_flag_dtm", TS),
    ("cf_site_id", "string"),
    ("cf_lot_id", "string"),
    ("cf_glass_id", "string"),
    ("cf_sub_sheet_id", "string"),
    ("cf_chip_id", "string"),
    ("cf_wo_id", "string"),
    ("cf_product_code", "string"),
    ("cf_abbr_no", "string"),
    ("cf_model_no", "string"),
    ("cf_part_no", "string"),
    ("cf_final_grade", "string"),
    ("cf_shipping_flag", "string"),
]

# Columns only the BEOL snapshot has.
_BEOL_ONLY: list[tuple[str, str]] = [
    ("feol_input_part_no", "string"),
    ("feol_update_dtm", TS),
    ("feol_wh_receive_dtm", TS),
    ("feol_wh_shipping_dtm", TS),
    ("beol_fab_code", FAB),
    ("beol_start_date", TS),
    ("beol_receive_dtm", TS),
    ("beol_shipping_flag_dtm", TS),
    ("beol_site_id", "string"),
    ("beol_chip_type", "string"),
    ("beol_wo_id", "string"),
    ("beol_batch_id", "string"),
    ("beol_product_code", "string"),
    ("beol_abbr_no", "string"),
    ("beol_model_no", "string"),
    ("beol_part_no", "string"),
    ("beol_shipping_flag", "string"),
    ("cell_final_grade", "string"),
    ("cell_input_part_no", "string"),
    ("cell_source_fab_code", FAB),
]

FEOL_COLUMNS: list[tuple[str, str]] = [
    ("create_date", "date"),
    ("create_dtm", TS),
    ("event_dtm", TS),
    ("current_stage", "string"),
    ("tft_chip_id_rrn", KEY),
    ("tft_glass_id", "string"),
    ("tft_sub_sheet_id", "string"),
    ("tft_chip_id", "string"),
    ("array_fab_code", FAB),
    ("array_start_date", TS),
    ("array_comp_dtm", TS),
    ("array_site_id", "string"),
    ("array_chip_type", "string"),
    ("array_wo_id", "string"),
    ("array_lot_id", "string"),
    ("array_product_code", "string"),
    ("array_abbr_no", "string"),
    ("array_model_no", "string"),
    ("array_part_no", "string"),
    ("array_final_grade", "string"),
    ("array_scrap_flag", "string"),
    ("array_shipping_flag", "string"),
    ("array_terminate_flag", "string"),
    ("array_recycle_flag", "string"),
    ("array_input_cancel_flag", "string"),
    ("array_scrap_flag_dtm", TS),
    ("array_shipping_flag_dtm", TS),
    ("array_terminate_flag_dtm", TS),
    ("array_recycle_flag_dtm", TS),
    ("array_input_cancel_flag_dtm", TS),
    ("mapping_tft_chip_id_rrn", KEY),
    ("array_1st_grade", "string"),
    ("array_input_part_no", "string"),
    ("array_1st_test_time", TS),
    ("array_final_test_time", TS),
    ("array_update_dtm", TS),
    ("array_wh_shipping_dtm", TS),
    ("feol_fab_code", FAB),
    ("feol_start_date", TS),
    ("feol_receive_dtm", TS),
    ("feol_shipping_flag_dtm", TS),
    ("feol_site_id", "string"),
    ("feol_chip_type", "string"),
    ("feol_wo_id", "string"),
    ("feol_batch_id", "string"),
    ("feol_product_code", "string"),
    ("feol_abbr_no", "string"),
    ("feol_model_no", "string"),
    ("feol_part_no", "string"),
    ("feol_shipping_flag", "string"),
    ("prt_fab_code", FAB),
    ("prt_shipping_flag_dtm", TS),
    ("prt_wo_id", "string"),
    ("prt_product_code", "string"),
    ("prt_model_no", "string"),
    ("prt_abbr_no", "string"),
    ("prt_lot_id", "string"),
    ("prt_glass_id", "string"),
    ("prt_chip_id", "string"),
    ("prt_part_no", "string"),
    ("prt_final_grade", "string"),
    ("prt_shipping_flag", "string"),
    ("cell_scrap_flag", "string"),
    ("cell_scrap_flag_dtm", TS),
    ("cell_production_area", "string"),
    ("cell_process_type", "string"),
    ("cf_fab_code", FAB),
    ("cf_shipping_flag_dtm", TS),
    ("cf_site_id", "string"),
    ("cf_lot_id", "string"),
    ("cf_glass_id", "string"),
    ("cf_sub_sheet_id", "string"),
    ("cf_chip_id", "string"),
    ("cf_wo_id", "string"),
    ("cf_product_code", "string"),
    ("cf_abbr_no", "string"),
    ("cf_model_no", "string"),
    ("cf_part_no", "string"),
    ("cf_final_grade", "string"),
    ("cf_shipping_flag", "string"),
]
BEOL_COLUMNS: list[tuple[str, str]] = [
    ("create_date", "date"),
    ("create_dtm", TS),
    ("event_dtm", TS),
    ("current_stage", "string"),
    ("tft_chip_id_rrn", KEY),
    ("tft_glass_id", "string"),
    ("tft_sub_sheet_id", "string"),
    ("tft_chip_id", "string"),
    ("array_fab_code", FAB),
    ("array_start_date", TS),
    ("array_comp_dtm", TS),
    ("array_site_id", "string"),
    ("array_chip_type", "string"),
    ("array_wo_id", "string"),
    ("array_lot_id", "string"),
    ("array_product_code", "string"),
    ("array_abbr_no", "string"),
    ("array_model_no", "string"),
    ("array_part_no", "string"),
    ("array_final_grade", "string"),
    ("array_scrap_flag", "string"),
    ("array_shipping_flag", "string"),
    ("array_terminate_flag", "string"),
    ("array_recycle_flag", "string"),
    ("array_input_cancel_flag", "string"),
    ("array_scrap_flag_dtm", TS),
    ("array_shipping_flag_dtm", TS),
    ("array_terminate_flag_dtm", TS),
    ("array_recycle_flag_dtm", TS),
    ("array_input_cancel_flag_dtm", TS),
    ("mapping_tft_chip_id_rrn", KEY),
    ("array_1st_grade", "string"),
    ("array_input_part_no", "string"),
    ("array_1st_test_time", TS),
    ("array_final_test_time", TS),
    ("array_update_dtm", TS),
    ("array_wh_shipping_dtm", TS),
    ("feol_fab_code", FAB),
    ("feol_start_date", TS),
    ("feol_receive_dtm", TS),
    ("feol_shipping_flag_dtm", TS),
    ("feol_site_id", "string"),
    ("feol_chip_type", "string"),
    ("feol_wo_id", "string"),
    ("feol_batch_id", "string"),
    ("feol_product_code", "string"),
    ("feol_abbr_no", "string"),
    ("feol_model_no", "string"),
    ("feol_part_no", "string"),
    ("feol_shipping_flag", "string"),
    ("prt_fab_code", FAB),
    ("prt_shipping_flag_dtm", TS),
    ("prt_wo_id", "string"),
    ("prt_product_code", "string"),
    ("prt_model_no", "string"),
    ("prt_abbr_no", "string"),
    ("prt_lot_id", "string"),
    ("prt_glass_id", "string"),
    ("prt_chip_id", "string"),
    ("prt_part_no", "string"),
    ("prt_final_grade", "string"),
    ("prt_shipping_flag", "string"),
    ("cell_scrap_flag", "string"),
    ("cell_scrap_flag_dtm", TS),
    ("cell_production_area", "string"),
    ("feol_input_part_no", "string"),
    ("feol_update_dtm", TS),
    ("feol_wh_receive_dtm", TS),
    ("feol_wh_shipping_dtm", TS),
    ("beol_fab_code", FAB),
    ("beol_start_date", TS),
    ("beol_receive_dtm", TS),
    ("beol_shipping_flag_dtm", TS),
    ("beol_site_id", "string"),
    ("beol_chip_type", "string"),
    ("beol_wo_id", "string"),
    ("beol_batch_id", "string"),
    ("beol_product_code", "string"),
    ("beol_abbr_no", "string"),
    ("beol_model_no", "string"),
    ("beol_part_no", "string"),
    ("beol_shipping_flag", "string"),
    ("cell_final_grade", "string"),
    ("cell_input_part_no", "string"),
    ("cell_source_fab_code", FAB),
]

# Master: the key first, then every snapshot column once, then the master's own columns.
_MASTER_EXTRA: list[tuple[str, str]] = [
    ("update_dtm", TS),
    ("update_date", "date"),
    ("beol_update_dtm", TS),
    ("module_final_grade", "string"),
    ("grade_change_flag", "string"),
    ("module_fab_code", FAB),
    ("array_update_flag", "string"),
    ("feol_update_flag", "string"),
    ("beol_update_flag", "string"),
]


def _master_columns() -> list[tuple[str, str]]:
    seen: dict[str, str] = {"tft_chip_id_rrn": KEY}
    for name, dtype in ARRAY_COLUMNS + _CELL_SHARED + _FEOL_ONLY + _BEOL_ONLY + _MASTER_EXTRA:
        seen.setdefault(name, dtype)
    return list(seen.items())


MASTER_COLUMNS: list[tuple[str, str]] = [
    ("tft_chip_id_rrn", KEY),
    ("create_date", "date"),
    ("create_dtm", TS),
    ("event_dtm", TS),
    ("current_stage", "string"),
    ("tft_glass_id", "string"),
    ("tft_sub_sheet_id", "string"),
    ("tft_chip_id", "string"),
    ("array_fab_code", FAB),
    ("array_start_date", TS),
    ("array_comp_dtm", TS),
    ("array_site_id", "string"),
    ("array_chip_type", "string"),
    ("array_wo_id", "string"),
    ("array_lot_id", "string"),
    ("array_product_code", "string"),
    ("array_abbr_no", "string"),
    ("array_model_no", "string"),
    ("array_part_no", "string"),
    ("array_final_grade", "string"),
    ("array_scrap_flag", "string"),
    ("array_shipping_flag", "string"),
    ("array_terminate_flag", "string"),
    ("array_recycle_flag", "string"),
    ("array_input_cancel_flag", "string"),
    ("array_scrap_flag_dtm", TS),
    ("array_shipping_flag_dtm", TS),
    ("array_terminate_flag_dtm", TS),
    ("array_recycle_flag_dtm", TS),
    ("array_input_cancel_flag_dtm", TS),
    ("mapping_tft_chip_id_rrn", KEY),
    ("array_1st_grade", "string"),
    ("array_input_part_no", "string"),
    ("array_1st_test_time", TS),
    ("array_final_test_time", TS),
    ("array_update_dtm", TS),
    ("array_wh_shipping_dtm", TS),
    ("feol_fab_code", FAB),
    ("feol_start_date", TS),
    ("feol_receive_dtm", TS),
    ("feol_shipping_flag_dtm", TS),
    ("feol_site_id", "string"),
    ("feol_chip_type", "string"),
    ("feol_wo_id", "string"),
    ("feol_batch_id", "string"),
    ("feol_product_code", "string"),
    ("feol_abbr_no", "string"),
    ("feol_model_no", "string"),
    ("feol_part_no", "string"),
    ("feol_shipping_flag", "string"),
    ("prt_fab_code", FAB),
    ("prt_shipping_flag_dtm", TS),
    ("prt_wo_id", "string"),
    ("prt_product_code", "string"),
    ("prt_model_no", "string"),
    ("prt_abbr_no", "string"),
    ("prt_lot_id", "string"),
    ("prt_glass_id", "string"),
    ("prt_chip_id", "string"),
    ("prt_part_no", "string"),
    ("prt_final_grade", "string"),
    ("prt_shipping_flag", "string"),
    ("cell_scrap_flag", "string"),
    ("cell_scrap_flag_dtm", TS),
    ("cell_production_area", "string"),
    ("cell_process_type", "string"),
    ("cf_fab_code", FAB),
    ("cf_shipping_flag_dtm", TS),
    ("cf_site_id", "string"),
    ("cf_lot_id", "string"),
    ("cf_glass_id", "string"),
    ("cf_sub_sheet_id", "string"),
    ("cf_chip_id", "string"),
    ("cf_wo_id", "string"),
    ("cf_product_code", "string"),
    ("cf_abbr_no", "string"),
    ("cf_model_no", "string"),
    ("cf_part_no", "string"),
    ("cf_final_grade", "string"),
    ("cf_shipping_flag", "string"),
    ("feol_input_part_no", "string"),
    ("feol_update_dtm", TS),
    ("feol_wh_receive_dtm", TS),
    ("feol_wh_shipping_dtm", TS),
    ("beol_fab_code", FAB),
    ("beol_start_date", TS),
    ("beol_receive_dtm", TS),
    ("beol_shipping_flag_dtm", TS),
    ("beol_site_id", "string"),
    ("beol_chip_type", "string"),
    ("beol_wo_id", "string"),
    ("beol_batch_id", "string"),
    ("beol_product_code", "string"),
    ("beol_abbr_no", "string"),
    ("beol_model_no", "string"),
    ("beol_part_no", "string"),
    ("beol_shipping_flag", "string"),
    ("cell_final_grade", "string"),
    ("cell_input_part_no", "string"),
    ("cell_source_fab_code", FAB),
    ("update_dtm", TS),
    ("update_date", "date"),
    ("beol_update_dtm", TS),
    ("module_final_grade", "string"),
    ("grade_change_flag", "string"),
    ("module_fab_code", FAB),
    ("array_update_flag", "string"),
    ("feol_update_flag", "string"),
    ("beol_update_flag", "string"),
]

_SITE = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
]

DEFECT_FEED_COLUMNS: list[tuple[str, str]] = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_glass_id", "string"),
    ("tft_chip_id", "string"),
    ("test_time", TS),
    ("test_type", "string"),
    ("defect_code", "string"),
    ("test_signal_no", "double"),
    ("test_gate_no", "double"),
    ("defect_value", "double"),
    ("test_pox_x", "double"),
    ("test_pox_y", "double"),
    ("test_position", "string"),
    ("grade", "string"),
    ("repair_flag", "string"),
    ("repair_time", TS),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

TEST_FEED_COLUMNS: list[tuple[str, str]] = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_chip_id", "string"),
    ("test_time", TS),
    ("mfg_day", TS),
    ("test_type", "string"),
    ("test_mode", "string"),
    ("tool_id", "string"),
    ("op_id", "string"),
    ("grade", "string"),
    ("defect_code", "string"),
    ("note", "string"),
    ("first_yield_flag", "string"),
    ("final_yield_flag", "string"),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

QA_FEED_COLUMNS: list[tuple[str, str]] = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_glass_id", "string"),
    ("tft_chip_id", "string"),
    ("tft_sub_sheet_id", "string"),
    ("chip_labels", "string"),
    ("test_time", TS),
    ("mfg_day", TS),
    ("test_type", "string"),
    ("tool_id", "string"),
    ("op_id", "string"),
    ("judge_crit", "string"),
    ("pre_grade", "string"),
    ("grade", "string"),
    ("judge_cnt", "decimal(3,0)"),
    ("defect_code", "string"),
    ("defect_value", "float"),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

FMA_FEED_COLUMNS: list[tuple[str, str]] = [
    ("fab_code", "double"),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_chip_id", "string"),
    ("test_time", TS),
    ("fma_time", TS),
    ("mfg_day", TS),
    ("test_type", "string"),
    ("test_grade", "string"),
    ("fma_grade", "string"),
    ("fma_defect_code", "string"),
    ("judge_cnt", "double"),
    ("signal_no", "double"),
    ("gate_no", "double"),
    ("pox_x", "double"),
    ("pox_y", "double"),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

MATERIAL_FEED_COLUMNS = [
    ("fab_code", "double"),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("array_lot_id", "string"),
    ("tft_chip_id", "string"),
    ("material_type", "string"),
    ("material_vendor", "string"),
    ("material_part_no", "string"),
    ("material_lot_id", "string"),
    ("material_version", "string"),
    ("material_slot_id", "decimal(3,0)"),
    ("assembly_time", TS),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

SCRAP_FEED_COLUMNS: list[tuple[str, str]] = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_chip_id", "string"),
    ("scrap_mfg_day", TS),
    ("event_dtm", TS),
    ("scrap_code", "string"),
    ("scrap_desc", "string"),
    ("wo_id", "string"),
    ("part_no", "string"),
    ("cell_grade", "string"),
    ("module_final_grade", "string"),
    ("unscrap_flag", "string"),
    ("unscrap_flag_dtm", TS),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

DEFECT_LEGACY_COLUMNS: list[tuple[str, str]] = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_glass_id", "string"),
    ("tft_chip_id", "string"),
    ("test_time", TS),
    ("test_type", "string"),
    ("defect_code", "string"),
    ("test_signal_no", "double"),
    ("test_gate_no", "double"),
    ("defect_value", "double"),
    ("test_pox_x", "double"),
    ("test_pox_y", "double"),
    ("test_position", "string"),
    ("grade", "string"),
    ("repair_flag", "string"),
    ("repair_time", TS),
    ("create_dtm", TS),
    ("update_dtm", TS),
    ("legacy_loaded_at", TS),
]

PCC_CODE_FEED_COLUMNS = [
    ("fab_code", FAB),
    ("process_stage", "string"),
    ("site_type", "string"),
    ("site_id", "string"),
    ("tft_chip_id_rrn", KEY),
    ("array_lot_id", "string"),
    ("tft_chip_id", "string"),
    ("sheet_id", "string"),
    ("chip_id", "string"),
    ("pcc_code", "string"),
    ("pcc_reason_code", "string"),
    ("x_axis", "double"),
    ("y_axis", "double"),
    ("def_desc", "string"),
    ("op_id", "string"),
    ("test_time", TS),
    ("create_dtm", TS),
    ("update_dtm", TS),
]

SITE_SETTINGS_COLUMNS = [
    ("process_stage", "string"),
    ("subject", "string"),
    ("fab_id", "string"),
    ("fab_code", FAB),
    ("site_id", "string"),
    ("op_id", "string"),
    ("test_ops", "array<string>"),
    ("sheet_rules", "array<int>"),
]

# Route fact: the fab a panel passed at each stage.
ROUTE_COLUMNS = [
    ("tft_chip_id_rrn", KEY),
    ("array_fab_code", FAB),
    ("feol_fab_code", FAB),
    ("beol_fab_code", FAB),
    ("create_dtm", TS),
    ("lm_time", TS),
]

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "array_moves": ARRAY_COLUMNS,
    "feol_moves": FEOL_COLUMNS,
    "beol_moves": BEOL_COLUMNS,
    "panel_master": MASTER_COLUMNS,
    "panel_master_legacy": MASTER_COLUMNS,
    "pcc_code_feed": PCC_CODE_FEED_COLUMNS,
    "defect_feed": DEFECT_FEED_COLUMNS,
    "defect_legacy": DEFECT_LEGACY_COLUMNS,
    "test_feed": TEST_FEED_COLUMNS,
    "qa_feed": QA_FEED_COLUMNS,
    "fma_feed": FMA_FEED_COLUMNS,
    "material_feed": MATERIAL_FEED_COLUMNS,
    "scrap_feed": SCRAP_FEED_COLUMNS,
    "site_settings": SITE_SETTINGS_COLUMNS,
}

STAGE_TABLES = {"ARRAY": "array_moves", "FEOL": "feol_moves", "BEOL": "beol_moves"}
STAGE_COLUMNS = {"ARRAY": ARRAY_COLUMNS, "FEOL": FEOL_COLUMNS, "BEOL": BEOL_COLUMNS}


_SIMPLE: dict[str, DataType] = {
    "string": StringType(),
    "date": DateType(),
    TS: TimestampNTZType(),
    "double": DoubleType(),
    "float": FloatType(),
    "int": IntegerType(),
    "bigint": LongType(),
}


def data_type(text: str) -> DataType:
    """The Spark type of a type name used in the declarations above."""
    if text in _SIMPLE:
        return _SIMPLE[text]
    if text.startswith("decimal("):
        precision, scale = text[len("decimal(") : -1].split(",")
        return DecimalType(int(precision), int(scale))
    if text.startswith("array<"):
        return ArrayType(data_type(text[len("array<") : -1]))
    raise ValueError(f"undeclared type {text}")


def schema_of(cols: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, data_type(t), True) for n, t in cols])


def schema(name: str) -> StructType:
    """StructType of a declared table."""
    return schema_of(TABLE_COLUMNS[name])
