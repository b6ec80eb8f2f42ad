"""Every query with an oracle statement agrees with DuckDB on the small and odd tables."""

import pytest

from compare import compare_tables, data_dir, duckdb_table
from drivelake import jobs
from drivelake.operators import ingest
from drivelake.oracles import ORACLE_SQL
from drivelake.sources.warehouse import Warehouse

IN_PLACE = {"loaded_can_readings": "can", "loaded_gps_fixes": "gps"}
NAMES = sorted(ORACLE_SQL)


def _run(spark, name, folder, tmp_path):
    if name in IN_PLACE:
        src = Warehouse(spark, folder)
        wh = Warehouse(spark, str(tmp_path / "wh"))
        kind = IN_PLACE[name]
        for t in ("recordings", f"{kind}_csv_lines", f"{kind}_log"):
            src.read(t).write.parquet(wh.path(t))
        fn = ingest.ingest_can_csv if kind == "can" else ingest.ingest_gps_csv
        out, _, _ = fn(wh.read("recordings"), wh.read(f"{kind}_csv_lines"), wh)
        return out
    return getattr(jobs, name)(spark, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, name, scale, tmp_path):
    folder = data_dir(scale)
    got = _run(spark, name, folder, tmp_path).toArrow()
    want = duckdb_table(folder, ORACLE_SQL[name])
    assert compare_tables(got, want, rel=1e-9, abs_=1e-9) == []
