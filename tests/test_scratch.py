from pathlib import Path

import pytest

from clinlake.sources.scratch import materialize_with_metrics


def test_scratch_table_detects_corruption_without_sidecar_files(spark):
    materialized = materialize_with_metrics(
        spark.range(1_000, numPartitions=1).selectExpr("xxhash64(id) AS n"), "numbers"
    )
    (data_file,) = Path(materialized.folder.removeprefix("file:")).iterdir()
    assert len(materialized.rows.collect()) == materialized.count == 1_000

    # Flip one bit to simulate file corruption.
    content = bytearray(data_file.read_bytes())
    content[4_000] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        materialized.rows.select("n").collect()
