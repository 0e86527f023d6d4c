import pytest

from shelfwise.sources.delimited import read_ratings_csv, read_readers_csv, read_sales_csv


def test_sales_export_keeps_quotes_commas_and_placeholders(spark, tmp_path):
    # Made-up listing rows for the test.
    text = (
        "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales\n"
        '1,"Beta, The",DS,2008,Puzzle,PubA,1.00,1.00,3.00,0.25\n'
        '2,"Say ""hi""",Wii,N/A,Sports,N/A,0.10,,0.00,0.60\n'
    )
    (tmp_path / "sales.csv").write_text(text)
    rows = read_sales_csv(spark, str(tmp_path / "sales.csv")).orderBy("sale_id").collect()
    assert [r.name for r in rows] == ["Beta, The", 'Say "hi"']
    assert rows[1].year == "N/A" and rows[1].eu_sales is None and rows[0].jp_sales == 3.0


def test_ratings_export_keeps_leading_zeros(spark, tmp_path):
    # Made-up ratings for the test.
    text = '"User-ID";"ISBN";"Book-Rating"\n"276725";"034545104X";"0"\n"276726";"0155061224";"5"\n'
    (tmp_path / "r.csv").write_text(text)
    rows = read_ratings_csv(spark, str(tmp_path / "r.csv")).orderBy("user_id").collect()
    assert [(r.user_id, r.isbn, r.book_rating) for r in rows] == [(276725, "034545104X", 0), (276726, "0155061224", 5)]


def test_readers_export_keeps_null_text(spark, tmp_path):
    # Made-up readers for the test.
    text = '"User-ID";"Location";"Age"\n"1";"nyc, new york, usa";NULL\n"2";"stockton, california, usa";"18"\n'
    (tmp_path / "u.csv").write_text(text)
    rows = read_readers_csv(spark, str(tmp_path / "u.csv")).orderBy("user_id").collect()
    assert [(r.location, r.age) for r in rows] == [("nyc, new york, usa", "NULL"), ("stockton, california, usa", "18")]


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_sales_lines_bind_by_header_name_and_quarantine(spark):
    from shelfwise.sources.feed import parse_sales_lines

    # Made-up delivery: reordered header with a byte-order mark, carriage returns and bad lines.
    lines = [
        "\ufeffname,RANK,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales\r",
        '"Voyage, The",7,DS,2009,Strategy,Kasa,1.1,1.46,0.47,0.13\r',
        '"Say ""hi""",8,Wii,N/A,Sports,,0.5,,0,0\r',
        "",
        "Alpha,9.0,DS,2009,Strategy,Kasa,1,1,1,1",
        "Beta,10,DS,2009,Strategy,Kasa,1.2.3,1,1,1",
        "Gamma,11,DS,2009,Strategy,Kasa,1,1,1",
        '"Delta,12,DS,2009,Strategy,Kasa,1,1,1,1',
        "name,rank,platform,year,genre,publisher,na_sales,eu_sales,jp_sales,other_sales",
    ]
    valid, bad = parse_sales_lines(_lines(spark, "incoming/sales/a.csv", lines))
    rows = {r.sale_id: r for r in valid.collect()}
    assert set(rows) == {7, 8}
    assert rows[7].name == "Voyage, The" and rows[7].other_sales == 0.13 and rows[7].line_no == 2
    assert rows[8].name == 'Say "hi"' and rows[8].publisher is None and rows[8].eu_sales is None
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {
        5: "rank is not an integer",
        6: "regional figure is not a decimal",
        7: "wrong field count",
        8: "unbalanced quotes",
    }


def test_rating_lines_keep_isbn_text_and_quarantine(spark):
    from shelfwise.sources.feed import parse_ratings_lines

    # Made-up delivery lines.
    lines = [
        '\ufeff"User-ID";"ISBN";"Book-Rating"',
        '"276725";"034545104X ";"0"\r',
        "276726;0155061224;10",
        '"1";"2";"11"',
        '"1";"";"5"',
        '"x1";"0155061224";"5"',
        '"1";"0155061224";"7.5"',
        '"1";"0155061224";"5";"extra"',
        '"1";"0155061224";"5',
        "   ",
    ]
    valid, bad = parse_ratings_lines(_lines(spark, "incoming/ratings/a.csv", lines))
    assert sorted((r.user_id, r.isbn, r.book_rating) for r in valid.collect()) == [
        (276725, "034545104X ", 0),
        (276726, "0155061224", 10),
    ]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("row", ["1;a;x7", "1;a;5;6", "1;a"])
def test_export_rows_that_do_not_fit_are_not_read_as_nulls(spark, tmp_path, row):
    # Made-up ratings: the second has a wrong number, or a field too many or too few.
    (tmp_path / "r.csv").write_text(f"User-ID;ISBN;Book-Rating\n1;b;5\n{row}\n")
    with pytest.raises(Exception, match="x7|[Mm]alformed|MALFORMED"):
        read_ratings_csv(spark, str(tmp_path / "r.csv")).select("isbn", "book_rating").collect()
