"""Only a path that was never written counts as an empty store."""

import pytest

from funnelspark.sources.tables import read_if_written


def test_missing_path_is_empty_and_damaged_file_is_an_error(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    # Made up for the test: bytes that are no Parquet file.
    (tmp_path / "part.parquet").write_bytes(b"damaged" * 10)
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path))
