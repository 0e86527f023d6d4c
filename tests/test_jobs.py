import csv
import io
import re

import pytest

from shelfwise.plans import jobs
from shelfwise.plans import ratings as RQ
from shelfwise.plans import recommend as RP
from shelfwise.sources import feed
from tests._oracle import assert_same, duck, rows_of

SALES_NAMES = ["rank", "name", "platform", "year", "genre", "publisher", "na_sales", "eu_sales", "jp_sales", "other_sales"]


def _clean(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _split(line, sep):
    """Independent splitter: the csv module in strict mode, plus a check that
    every field is either fully quoted or free of quotes."""
    pieces = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            buf = []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            pieces.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] != sep:
                if line[j] == '"':
                    return None
                j += 1
            pieces.append(line[i:j])
            i = j
        if i == n:
            return pieces
        if line[i] != sep:
            return None
        i += 1
        if i == n:
            pieces.append("")
            return pieces


def test_independent_splitter_agrees_with_csv_module():
    for line in ['a,"b, c",,"d ""q"""', '1,2,3', '"x",', ',']:
        assert _split(line, ",") == next(csv.reader(io.StringIO(line), strict=True))


def _expected_sales(folder):
    lines = duck(folder).execute(
        "SELECT file_name, line_no, line FROM feed_lines WHERE file_name LIKE 'incoming/sales/%' ORDER BY 1, 2"
    ).fetchall()
    headers = {}
    for f, no, line in lines:
        fields = _split(_clean(line), ",")
        if fields is not None and sorted(x.lower() for x in fields) == sorted(SALES_NAMES) and f not in headers:
            headers[f] = [x.lower() for x in fields]
    out = []
    for f, no, line in lines:
        text = _clean(line)
        if text.strip() == "":
            continue
        fields = _split(text, ",")
        if fields is not None and sorted(x.lower() for x in fields) == sorted(SALES_NAMES):
            continue
        if fields is None or len(fields) != 10:
            continue
        rec = dict(zip(headers.get(f, SALES_NAMES), fields))
        if not re.fullmatch(r"[0-9]+", rec["rank"]):
            continue
        figs = [rec[c] for c in SALES_NAMES[6:]]
        if any(x != "" and not re.fullmatch(r"[0-9]+(\.[0-9]+)?", x) for x in figs):
            continue
        val = lambda x: x if x != "" else None
        out.append((f, no, int(rec["rank"]), *[val(rec[c]) for c in SALES_NAMES[1:6]],
                    *[float(x) if x != "" else None for x in figs]))
    return out


def _expected_ratings(folder):
    lines = duck(folder).execute(
        "SELECT file_name, line_no, line FROM feed_lines WHERE file_name LIKE 'incoming/ratings/%' ORDER BY 1, 2"
    ).fetchall()
    out = []
    for f, no, line in lines:
        text = _clean(line)
        if text.strip() == "" or text.replace('"', "").lower() == "user-id;isbn;book-rating":
            continue
        fields = _split(text, ";")
        if fields is None or len(fields) != 3:
            continue
        uid, isbn, score = fields
        if not re.fullmatch(r"[0-9]+", uid) or isbn == "" or not re.fullmatch(r"[0-9]+", score):
            continue
        if not 0 <= int(score) <= 10:
            continue
        out.append((f, no, int(uid), isbn, int(score)))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sales_ingest_matches_independent_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.sales_csv_ingest(spark, folder).toPandas()
    import pandas as pd
    exp = pd.DataFrame(_expected_sales(folder), columns=list(got.columns))
    assert len(got) == len(exp) > 0
    assert rows_of(got, got.columns) == rows_of(exp, exp.columns)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ratings_ingest_matches_independent_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.ratings_csv_ingest(spark, folder).toPandas()
    import pandas as pd
    exp = pd.DataFrame(_expected_ratings(folder), columns=list(got.columns))
    assert len(got) == len(exp) > 0
    assert rows_of(got, got.columns) == rows_of(exp, exp.columns)


def test_quarantine_has_every_bad_line(spark, odd_dir):
    from shelfwise.sources.tables import read_table
    fl = read_table(spark, odd_dir, "feed_lines")
    lines = feed.delivered_lines(fl, feed.RATINGS_PREFIX)
    valid, bad = feed.parse_ratings_lines(lines)
    nonblank = duck(odd_dir).execute(
        "SELECT count(*) FROM feed_lines WHERE file_name LIKE 'incoming/ratings/%' AND trim(replace(replace(line, chr(65279), ''), chr(13), '')) <> '' "
        "AND lower(replace(replace(replace(line, chr(65279), ''), chr(13), ''), '\"', '')) <> 'user-id;isbn;book-rating'"
    ).fetchone()[0]
    assert valid.count() + bad.count() == nonblank
    assert bad.where("reason IS NULL").count() == 0


def test_similarity_table_job_matches_sql(spark, sf001):
    assert assert_same(jobs.similarity_table_job(spark, sf001), sf001, RQ.similarities_sql(RQ.IMPUTED_SQL)) > 0


def test_recommendations_batch_job_matches_sql(spark, sf001):
    sql = RP.batch_sql(RQ.similarities_sql(RQ.IMPUTED_SQL))
    assert assert_same(jobs.recommendations_batch_job(spark, sf001), sf001, sql) > 0


def test_sales_report_job_equals_report_over_ingested_rows(spark, sf001):
    from shelfwise.operators import sales as S
    got = jobs.sales_report_job(spark, sf001)
    sales = jobs.sales_csv_ingest(spark, sf001)
    gp = S.region_report(sales, ["genre", "platform"])
    exp = S.leaders_per_group(gp, "platform").select("platform", "genre", "best_sales", "best_region")
    assert sorted(got.collect()) == sorted(exp.collect())
    assert got.count() > 0


def test_job_rerun_replaces_output(spark, sf001, tmp_path):
    from shelfwise.sources.snapshots import read_snapshot
    from shelfwise.sources.tables import read_table
    out = str(tmp_path / "sims")
    ratings = read_table(spark, sf001, "book_ratings")
    jobs.run_similarity_table(spark, ratings, out)
    first = read_snapshot(spark, out, "similarities").count()
    jobs.run_similarity_table(spark, ratings, out)
    assert read_snapshot(spark, out, "similarities").count() == first


def test_book_recommendation_job_runs_pipeline_on_ingested_ratings(spark, odd_dir):
    got = jobs.book_recommendation_job(spark, odd_dir)
    assert got.columns == ["seed_isbn", "rank", "isbn", "similarity", "n_pairs", "book_title", "book_author",
                           "publisher", "year_of_publication", "seed_title", "seed_author"]


def test_sales_report_command_line_on_delivered_files(spark, tmp_path):
    from shelfwise.sources.snapshots import read_snapshot

    incoming = tmp_path / "incoming" / "sales"
    incoming.mkdir(parents=True)
    # Made-up delivery files: one with a byte-order mark and CRLF line ends.
    (incoming / "a.csv").write_bytes(
        "\ufeffRank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales\r\n"
        "1,Alpha,Wii,2006,Sports,PubA,4.00,3.00,1.00,0.50\r\n"
        '2,"Beta, The",DS,2008,Puzzle,PubA,1.00,1.00,3.00,0.25\r\n'.encode("utf-8")
    )
    (incoming / "b.csv").write_text(
        "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales\n"
        "3,Gamma,DS,2008,Racing,PubB,0.50,3.00,0.50,0.25\n"
        "4,Delta,PS2,N/A,Shooter,PubB,1.00,1.00,0.00,0.10\n"
        "5,Bad,PS2,2006,Sports,N/A,x,0.10,0.00,0.60\n"
    )
    out = str(tmp_path / "out")
    jobs.main(["sales-report", "--input", str(incoming), "--output", out])
    winners = {(r.platform, r.genre): (r.best_sales, r.best_region)
               for r in read_snapshot(spark, out, "best_genre_per_platform").collect()}
    assert winners == {("DS", "Racing"): (3.0, "EU"), ("DS", "Puzzle"): (3.0, "JP"),
                       ("PS2", "Shooter"): (1.0, "Na"), ("Wii", "Sports"): (4.0, "Na")}
    bad = read_snapshot(spark, out, "sales_quarantine").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(4, "regional figure is not a decimal")]
    peak = read_snapshot(spark, out, "peak_year_report").collect()
    assert [(r.year, r.year_sales, r.name) for r in peak] == [("2008", 9.5, "Beta, The")]


def test_batch_command_lines_write_their_tables(spark, sf0001, tmp_path):
    from shelfwise.sources.snapshots import read_snapshot

    sims = str(tmp_path / "sims")
    jobs.main(["similarity-table", "--ratings", f"{sf0001}/book_ratings.parquet", "--output", sims])
    assert assert_same(read_snapshot(spark, sims, "similarities"), sf0001, RQ.similarities_sql(RQ.IMPUTED_SQL)) > 0
    jobs.main(["recommendations-batch", "--similarities", sims, "--books", f"{sf0001}/books.parquet", "--output", sims])
    assert assert_same(read_snapshot(spark, sims, "recommendations_batch"), sf0001,
                       RP.batch_sql(RQ.similarities_sql(RQ.IMPUTED_SQL))) >= 0
    model = str(tmp_path / "model")
    jobs.main(["sales-model", "--sales", f"{sf0001}/game_sales.parquet", "--output", model])
    metrics = {r.model: r for r in read_snapshot(spark, model, "model_metrics").collect()}
    chosen = [m for m, r in metrics.items() if r.chosen]
    assert set(metrics) == {"random_forest", "gbt"} and len(chosen) == 1
    preds = read_snapshot(spark, model, "model_predictions")
    assert preds.columns == ["sale_id", "model", "prediction", "global_sales"]
    assert {r.model for r in preds.select("model").distinct().collect()} == set(chosen)


def test_recommend_command_line_on_delivered_files(spark, tmp_path):
    from shelfwise.sources.snapshots import read_snapshot

    # Made-up rating delivery, readers and catalogue.
    incoming = tmp_path / "incoming" / "ratings"
    incoming.mkdir(parents=True)
    lines = ['"User-ID";"ISBN";"Book-Rating"']
    for user, scores in {1: {"A": 8, "B": 6}, 2: {"A": 6, "B": 8, "C": 10}, 3: {"A": 10, "B": 0, "C": 9}}.items():
        lines += [f'"{user}";"{isbn}";"{r}"' for isbn, r in scores.items()]
    (incoming / "r1.csv").write_text("\n".join(lines) + "\n")
    readers = spark.createDataFrame([(1, "x", "25"), (2, "y", "NULL"), (3, "z", "33")], "user_id bigint, location string, age string")
    books = spark.createDataFrame([(b, f"Title {b}", "Au", 2000, "Pub", None, None, None) for b in "ABC"],
                                  "isbn string, book_title string, book_author string, year_of_publication int, "
                                  "publisher string, image_url_s string, image_url_m string, image_url_l string")
    readers.write.parquet(str(tmp_path / "readers.parquet"))
    books.write.parquet(str(tmp_path / "books.parquet"))
    out = str(tmp_path / "recs")
    jobs.main(["recommend", "--input", str(incoming), "--books", str(tmp_path / "books.parquet"),
               "--readers", str(tmp_path / "readers.parquet"), "--output", out, "A", "0.5", "1", "2"])
    recs = read_snapshot(spark, out, "recommendations").orderBy("rank").collect()
    assert [r.isbn for r in recs] and {r.seed_isbn for r in recs} == {"A"}
    assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
    assert all(r.seed_title == "Title A" for r in recs)
