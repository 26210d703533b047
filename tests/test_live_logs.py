"""Log files that appear while a stream runs: each line is stored once and every reader sees it once."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans import access, streams
from eventlens.plans.live_logs import follow_log_folder, reject_table, request_table
from eventlens.sources import growing
from eventlens.sources.growing import GrowingTable
from eventlens.streaming.runner import read_batches

from .compare import spark_rows


def line(second, url="/a"):
    # Made-up requests.
    return f"10.0.0.1 - - 24/11/2025:10:{second // 60}:{second % 60} +0000 GET {url}"


def test_files_are_loaded_once_across_restarts_and_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "FOLDERS", 3)
    monkeypatch.setattr(growing, "KEPT_VERSIONS", 4)
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    stored, query = 0, None
    for step in range(11):
        text = "".join(f"{line(step * 7 + i)}\n" for i in range(5)) + "broken\n\n24/11/2025\n" + line(1).replace("2025", "0000") + "\n"
        (tmp_path / "new").write_text(text if step != 4 else text.replace("\n", "\r\n"))
        (tmp_path / "new").rename(logs / f"{step}.log")
        if step % 4 == 0:
            if query:
                query.stop()
            query = follow_log_folder(spark, str(logs), out)
        query.processAllAvailable()
        stored += 5
        assert request_table(spark, out).read().count() == stored
    (logs / "copy.log").write_text((logs / "3.log").read_text())
    query.processAllAvailable()
    query.stop()
    requests, rejects = request_table(spark, out).read(), reject_table(spark, out).read()
    assert requests.count() == stored + 5 and requests.where("day = DATE'2025-11-24' AND url = '/a'").count() == stored + 5
    assert rejects.count() == 12 * 4 and rejects.where("reason IS NULL").isEmpty()
    assert len(requests.inputFiles()) < 30
    assert len(list((tmp_path / "out/requests/list").glob("[0-9]*"))) < 16


def test_a_reader_keeps_its_rows_while_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "FOLDERS", 2)
    table = GrowingTable(spark, str(tmp_path), "id long", sort_by="id")
    assert table.read().count() == 0
    readers = []
    for batch in range(7):
        table.append(spark.range(batch * 10, batch * 10 + 10), batch)
        table.append(spark.range(1000), batch)  # a batch that runs again
        readers.append(table.read())
    assert [r.agg(F.count("*"), F.max("id")).first() for r in readers] == [(10 * n, 10 * n - 1) for n in range(1, 8)]
    (tmp_path / "list/1000-unfinished").write_text("[")
    assert table.read().count() == 70
    GrowingTable(spark, str(tmp_path), "id long").replace(spark.range(3), 7)
    assert table.read().count() == 3 and readers[-1].count() == 70


def test_large_folders_are_not_written_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "FOLDERS", 2)
    monkeypatch.setattr(growing, "LARGE_FOLDER", 20_000)
    table = GrowingTable(spark, str(tmp_path), "id long")
    for batch, rows in enumerate((10, 100_000, 10, 100_000)):
        table.append(spark.range(rows), batch)
    assert table.read().count() == 200_020
    # The two small folders became one.
    assert len({r.path.rsplit("/", 1)[0] for r in table.read().select(F.input_file_name().alias("path")).distinct().collect()}) == 3


@pytest.mark.parametrize("stops", [0, 1])
def test_url_rankings_follow_a_log_folder(spark, tmp_path, stops):
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    steps = [[(i, f"/{i % 7}") for i in range(start, start + 300, 3)] for start in (0, 300, 600)]
    queries = []
    for number, step in enumerate(steps):
        (tmp_path / "new").write_text("".join(line(s, url) + "\n" for s, url in step) + "broken\n")
        (tmp_path / "new").rename(logs / f"{number}.log")
        if not queries or stops:
            for query in queries:
                query.stop()
            queries = streams.follow_hot_urls(spark, str(logs), out)
        for query in queries:
            query.processAllAvailable()
    for query in queries:
        query.stop()
    got = read_batches(spark, f"{out}/ranking", streams.URL_RANKING)
    parsed = access.parsed_access_lines(spark, "", str(logs)).where("reason IS NULL")
    # all windows that end before the last line's pane have been reported
    want = access.hot_urls_from(parsed).where(F.col("window_end") <= F.timestamp_seconds(F.lit(1763978400 + 895)))
    assert spark_rows(got) == spark_rows(want) and got.count() > 500
    assert spark.read.parquet(f"{out}/rejects").count() == 3
