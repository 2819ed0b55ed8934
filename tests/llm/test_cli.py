import hashlib

import pytest

from millwright.llm.cli import main
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


def test_job_writes_report_and_files_and_refuses_to_overwrite(spark, tmp_path, capsys):
    html = generate_text(1, 50)
    pages = documents(
        spark, [(1, "u", html), (2, "v", html)], "page_id long, url string, html string"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    args = ["warc_index", "--corpus", str(tmp_path), "--output", f"{tmp_path}/out"]
    main(args)
    with pytest.raises(SystemExit):
        main(args)
    assert "is not empty" in capsys.readouterr().err

    size_and_digest = len(html.encode()), hashlib.sha256(html.encode()).hexdigest()
    expected = [
        (1, *size_and_digest, "response", None),
        (2, *size_and_digest, "revisit", 1),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/report"), expected)
    assert (
        sum(
            path.read_bytes().count(html.encode())
            for path in tmp_path.glob("out/files/part-*")
        )
        == 1
    )
