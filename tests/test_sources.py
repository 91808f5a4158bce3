import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tickwise.schemas import BAR
from tickwise.sources.tables import preview_files


def test_preview_takes_the_first_five_files_with_rows(spark, scratch):
    folder = os.path.join(scratch, "bars")
    os.makedirs(folder)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sizes = {"part-00": 2, "part-01": 0, "part-02": 1, "part-03": 3, "part-04": 0, "part-05": 1, "part-06": 2,
             "part-07": 4}
    for name, n in sizes.items():
        table = pa.table({"time": pa.array([t0] * n, pa.timestamp("us", tz="UTC")),
                          "symbol": pa.array([name] * n, pa.string()), "ma1": pa.array([1.0] * n, pa.float64())})
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    rows = preview_files(spark, folder, 5).collect()
    files = sorted({r.file_name for r in rows})
    assert files == ["part-00.parquet", "part-02.parquet", "part-03.parquet", "part-05.parquet", "part-06.parquet"]
    assert len(rows) == 2 + 1 + 3 + 1 + 2

    # A file behind the chosen ones is never opened, not even a broken one.
    with open(os.path.join(folder, "part-99.parquet"), "wb") as broken:
        broken.write(b"not a table")
    assert preview_files(spark, folder, 5, BAR).count() == len(rows)
