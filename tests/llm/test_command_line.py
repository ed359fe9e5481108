import pyarrow.parquet as pq
import pytest

from chatsieve.llm.__main__ import main


@pytest.mark.usefixtures("spark")
def test_job_writes_output_and_refuses_to_overwrite(tables, sample_texts, tmp_path):
    arguments = ["license_scan", "--tables", tables, "--output", str(tmp_path / "out")]
    main(arguments)
    with pytest.raises(SystemExit, match="1"):
        main(arguments)
    assert pq.read_table(tmp_path / "out").num_rows == len(sample_texts)


def test_invalid_arguments_print_usage(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["license_scan"])
    assert "usage:" in capsys.readouterr().err
