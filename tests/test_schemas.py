"""Declared schemas agree with the stored tables, column for column."""

import pytest

from tracelake.plans import schemas


@pytest.mark.parametrize("name", sorted(schemas.TABLE_COLUMNS))
def test_declared_schema_matches_files(spark, data_root, name):
    stored = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").schema
    declared = schemas.schema(name)
    assert [(f.name, f.dataType) for f in declared.fields] == [(f.name, f.dataType) for f in stored.fields]


def test_stage_and_master_widths():
    assert (len(schemas.ARRAY_COLUMNS), len(schemas.FEOL_COLUMNS), len(schemas.BEOL_COLUMNS)) == (30, 80, 85)
    assert len(schemas.MASTER_COLUMNS) == 109
