"""Test the extractors against standard-library parsers and on hand-written files and pages.

All inline files, pages and messages, including the malformed ones, are synthetic test data.
"""

import re
from datetime import date, datetime
from html import unescape
from html.entities import html5

import pytest
from pyspark.sql.types import StructType

from marketlens.functions.numbers import rescue_whole_number
from marketlens.schemas import RECORD_SCHEMA
from marketlens.sources import (
    climate,
    diesel,
    exchange_rates,
    fertilizer,
    page_tables,
    price_reports,
    queries,
    stations,
)
from marketlens.sources.messages import parse_messages
from marketlens.sources.tables import load
from marketlens.streaming.queries import load_landed_records
from tests import odd_rows
from tests.plain import extractors as plain
from tests.support import (
    assert_same_rows,
    group_rows,
    make_input_df,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)

REPORT_HEADER = (
    "Fecha inicio;Producto;Sector;Variedad;Calidad;Tipo punto monitoreo;Precio promedio"
)


def make_lines(*files):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]


def make_pages(*pages, **common_fields):
    return [
        {
            "page_id": page_id,
            "http_status": 200 if html else None,
            "html": html,
            **common_fields,
        }
        for page_id, html in enumerate(pages, 1)
    ]


def row(*cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def test_delimited_files_match_csv_module(spark, data_dir):
    reports = read_rows(data_dir, "report_lines")
    rates = read_rows(data_dir, "fx_lines")
    lenient_df = queries.extract_price_reports_lenient(spark, data_dir)
    assert_same_rows(lenient_df, plain.price_reports(reports, lenient=True))
    assert_same_rows(
        queries.extract_price_reports(spark, data_dir), plain.price_reports(reports)
    )
    assert_same_rows(
        queries.extract_fx_history(spark, data_dir), plain.exchange_rates(rates)
    )


@pytest.mark.parametrize(
    "query, table, parse",
    [
        (queries.extract_diesel_prices, "diesel_pages", plain.diesel),
        (
            queries.extract_fertilizer_prices,
            "fertilizer_pages",
            plain.fertilizer_prices,
        ),
        (
            queries.extract_fertilizer_history,
            "fertilizer_pages",
            plain.fertilizer_history,
        ),
        (queries.extract_climate_matrix, "climate_pages", plain.climate),
    ],
)
def test_pages_match_html_parser(spark, data_dir, query, table, parse):
    expected = [record for page in read_rows(data_dir, table) for record in parse(page)]
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_station_pages_match_html_parser(spark, data_dir):
    tables = (read_rows(data_dir, name) for name in ("station_pages", "stations"))
    expected = plain.station_weather(*tables)
    assert_same_rows(queries.extract_station_weather(spark, data_dir), expected)


def test_all_table_rows_match_html_parser(spark, data_dir):
    expected = [
        {"page_table": name} | record
        for name in queries.PAGE_TABLES
        for page in read_rows(data_dir, name)
        for record in plain.table_rows(page)
        if page["http_status"] == 200
    ]
    assert_same_rows(queries.page_table_rows(spark, data_dir), expected)


def test_recovered_rows_match_html_parser(spark, data_dir):
    def row_key(record):
        return record["page_id"], record["table_no"], record["row_no"]

    expected = {
        (name, row_key(record)): record["cells"]
        for name in queries.PAGE_TABLES
        for page in read_rows(data_dir, name)
        for record in plain.table_rows(page)
    }
    recovered = collect_dicts(queries.recover_damaged_tables(spark, data_dir))
    assert any(record["n_unclosed_cells"] for record in recovered)
    assert all(
        record["cells"] == expected[record["page_table"], row_key(record)]
        for record in recovered
    )


def test_price_reports_handle_malformed_lines(spark, either_size):
    preamble = ["Sondeo", "", "01-01-2024;a;b;c;d;e;1", ""]
    body = [
        '1/2/2024; Papa ;;"Mezcla ""fina""; granel";"";Feria libre;1.234,5',
        "01-02-2024;Papa;Sur;;;;$ 980",
        "30-02-2024;Papa;Sur;;;;100",
        "01-02-24;Papa;Sur;;;;100",
        "01-02-2024;Papa;Sur;;;;1,2,3",
        "01-02-2024;Papa;Sur;;;;-,5",
        "01-02-2024;Papa",
        REPORT_HEADER,
        "",
    ]
    reordered_header = ";".join(["Extra", *reversed(REPORT_HEADER.split(";"))])
    lines = make_lines(
        [*preamble, REPORT_HEADER, *body],
        [*preamble, reordered_header, "; 70 ;;;;;Uva;29-02-2024"],
        [*preamble, REPORT_HEADER.replace("Calidad", "calidad"), *body],
        preamble[:3],
    )
    strict = price_reports.extract(make_input_df(spark, "report_lines", lines))
    assert_same_rows(strict.records, plain.price_reports(lines))
    assert collect_sorted_tuples(
        strict.records, "product", "variety", "quality", "price"
    ) == [
        (" Papa ", 'Mezcla "fina"; granel', None, 1234.5),
        ("Uva", None, None, 70.0),
    ]
    assert dict(collect_sorted_tuples(strict.issues, "issue_at", "issue")) == {
        **{f"file 1 line {n}": "unreadable price" for n in (7, 10, 11, 12)},
        **{f"file 1 line {n}": "malformed date" for n in (8, 9, 13)},
        "file 1 line 14": "blank line",
        "file 3 line 5": "header lacks a required column",
        "file 4 line 1": "no header line",
    }
    lenient = price_reports.extract(
        make_input_df(spark, "report_lines", lines), rescue_whole_number
    )
    assert collect_sorted_tuples(lenient.records, "price") == [
        (0,),
        (70,),
        (980,),
        (1234,),
    ]


def test_exchange_rates_report_invalid_headers_and_dates(spark, caplog):
    header = '"Fecha","Último","Apertura","Máximo","Mínimo","% var."'
    body = [
        '" 4.3.2025 ","1.020,67","","1,5",2,"-0,35%"',
        '"05.03.2024","-"',
        "1.1.2023,1",
        "x,1",
    ]
    lines = make_lines([header, *body], ["Fecha,Último", *body])
    result = exchange_rates.extract(make_input_df(spark, "fx_lines", lines))
    assert collect_sorted_tuples(
        result.records, "obs_date", "price", "variation", "open_text", "low_text"
    ) == [
        (date(2024, 3, 5), 0.0, 0.0, None, None),
        (date(2025, 3, 4), 1020.67, -0.35, None, "2"),
    ]
    assert collect_sorted_tuples(result.issues, "issue_at", "issue") == [
        ("file 1 line 5", "malformed date"),
        ("file 2 line 1", "header lacks a required column"),
    ]
    assert (result.n_records, result.n_issues) == (2, 2)
    assert "malformed date at file 1 line 5 (1 in all)" in caplog.text


def test_diesel_variation_resets_only_after_malformed_date(spark):
    weekly_prices = [
        ("31-02-24", "1.025"),
        ("08-ENE-2024", ""),
        ("1-13-24", "1.020"),
        ("01-xyz-24", "999"),
        ("18-dic-23", "n/d"),
        ("11-12-23", "10"),
    ]
    body = "".join(
        row(day, 0, 0, 0, price) + row("corta") for day, price in weekly_prices
    )
    pages = make_pages(
        f"<table><tbody>{body}</tbody></table>", f"<table>{body}</table>", None
    )
    result = diesel.extract(make_input_df(spark, "diesel_pages", pages))
    assert collect_sorted_tuples(
        result.records, "row_no", "obs_date", "month_name", "price", "variation"
    ) == [
        (1, None, "febrero", 1025.0, 5.0),
        (5, None, None, 1020.0, 0.0),
        (9, date(2023, 12, 18), "diciembre", 0.0, -10.0),
        (11, date(2023, 12, 11), "diciembre", 10.0, 0.0),
    ]
    assert dict(collect_sorted_tuples(result.issues, "issue_at", "issue")) == {
        **{f"page 1 row {n}": "too few cells" for n in range(2, 13, 2)},
        "page 1 row 3": "unreadable price",
        "page 1 row 7": "malformed date",
        "page 2": "no table",
        "page 3": "no table",
    }


def test_fertilizer_month_spellings(spark):
    first = (
        row("ene.&nbsp;2024", "1.000,5", "-")
        + row("Sep. 2025", "-2,5", " 1,5 % ")
        + row()
    )
    first += (
        row("enero 2024", "3,5", "")
        + row("dic. 1999", "-7,9", "-1%")
        + row("Total", 9, 9)
    )
    second = (
        row("feb. 2024", 4, 4, tag="th")
        + row("mar. 2024", "s/i", 4)
        + row("abr. 2024", 4)
    )
    pages = make_pages(
        f"<table>{first}</table><table>{second}</table>", "<p>nada", fertilizer="Urea"
    )
    pages_df = make_input_df(spark, "fertilizer_pages", pages)
    records_df = fertilizer.extract(pages_df).records
    assert collect_sorted_tuples(
        records_df, "row_no", "month_name", "price_whole", "variation"
    ) == [
        (1, "enero", 1000, 0.0),
        (2, "septiembre", -2, 1.5),
        (4, "ero.", 4, 0.0),
        (7, "febrero", 4, 4.0),
    ]
    assert collect_sorted_tuples(
        fertilizer.history(pages_df), "year_num", "price", "variation"
    ) == [
        (1999, -7, -1.0),
        (2024, 1000, None),
    ]


def test_invalid_station_pages_are_skipped_and_reported(spark):
    def make_page(attributes, *headers):
        head = row("Lecturas", tag="th") + row(*headers, tag="th")
        body = row("1,5", "01-04-2024 00:00", "--") + row("2.5", "01-04-2024 01:00")
        body += row("", "mañana", "12,0")
        return f"<table {attributes}><thead>{head}</thead><tbody>{body}"

    headers = ["Precipitaci&oacute;n horaria", "Fecha Hora", "Temp. promedio aire"]
    pages = make_pages(
        make_page("CLASS='datos tabla_paginada'", *headers),
        make_page("class=tabla_paginada", *headers),
        make_page('class="tabla_paginada_2" id="tabla_paginada"', *headers),
        make_page('class="tabla_paginada"', *headers[:2]),
        None,
        station_id=1,
        quarter_label="2024-Q2",
    )
    input_dfs = make_input_df(spark, "station_pages", pages), make_input_df(
        spark, "stations", odd_rows.stations()
    )
    result = stations.extract(*input_dfs)
    assert collect_sorted_tuples(
        result.records, "obs_date", "district", "year_num", "temperature", "rainfall"
    ) == [
        (None, "Norte", 0, 12.0, 0.0),
        (date(2024, 4, 1), "Norte", 2024, 0.0, 8.0),
    ]
    assert collect_sorted_tuples(result.issues, "issue_at", "issue") == [
        ("page 3 of 2024-Q2", "no table"),
        ("page 4 of 2024-Q2", "header lacks a required column"),
        ("page 5 of 2024-Q2", "request failed"),
    ]
    unfilled_df = stations.extract(*input_dfs, zero_fill=False).records
    assert collect_sorted_tuples(unfilled_df, "temperature") == [(None,), (12.0,)]


def test_climate_months_are_resolved_by_header_or_position(spark):
    body = row(30, "1,5", "2.5", "-") + row("Sensor", 1, 1)
    pages = make_pages(
        f"<table>{row('Día', 'Julio', 'Febrero', tag='th')}{body}</table>",
        f"<table><thead>{row('Día', tag='th')}{row('Marzo', tag='th')}</thead>{body}</table>",
        f"<table>{row('Día', 'Ene', 'Feb', tag='th')}{body}</table><table>{row(1, 9)}</table>",
        "<p>Sin resultados",
        None,
        kind="uv",
        district="Norte",
        page_year=2024,
    )
    result = climate.extract(make_input_df(spark, "climate_pages", pages))
    assert collect_sorted_tuples(
        result.records, "page_id", "month_name", "obs_date", "uv", "humidity"
    ) == [
        (1, "febrero", None, 2.5, None),
        (1, "julio", date(2024, 7, 30), 1.5, None),
        (2, "marzo", date(2024, 3, 30), 1.5, None),
        (3, "enero", date(2024, 1, 30), 1.5, None),
        (3, "febrero", None, 2.5, None),
    ]
    assert collect_sorted_tuples(result.issues, "issue_at", "issue") == [
        ("page 1 row 3", "malformed date"),
        ("page 2 row 4", "malformed date"),
        ("page 3", "months read by position"),
        ("page 3 row 3", "malformed date"),
        ("page 4", "no table"),
        ("page 5", "request failed"),
    ]


def test_table_rows_handles_html_edge_cases(spark):
    html = (
        "<script>'<table><tr><td>no'</script><!-- <table><tr><td>no -->"
        '<TABLE><tr></tr><TR><th title="a > b">&amp;lt; &#233;&#xE9;&apos;</th>'
        "<td> 1 < 2 </td>x</TR>"
        f"<tr><td>antes <table>{row('dentro')}</table>después<td><b> a</b>b&nbsp;"
        f"{row('x' * 300_000, '')}</TABLE><track><td>fuera</td>"
    )
    actual_df = page_tables.table_rows(
        spark.createDataFrame([(html,), (None,)], "html string")
    )
    assert collect_sorted_tuples(actual_df, "table_no", "row_no", "cells") == [
        (1, 2, ["&lt; éé'", "1 < 2"]),
        (1, 3, ["antes después", "ab"]),
        (1, 4, ["x" * 300_000, ""]),
        (2, 1, ["dentro"]),
    ]


def test_only_malformed_tables_are_recovered(spark):
    html = f"<table>{row(1, 2)}</table><table><tr><td>a<td>b</tr><tr><td>c</td></table>"
    actual_df = page_tables.damaged_table_rows(
        spark.createDataFrame([(html,)], "html string")
    )
    assert collect_sorted_tuples(
        actual_df, "table_no", "cells", "n_unclosed_cells", "damage"
    ) == [
        (2, ["a", "b"], 2, ["unclosed cell", "unclosed row"]),
        (2, ["c"], 0, ["unclosed cell", "unclosed row"]),
    ]


def test_detects_all_markup_error_types(spark):
    expected_errors = {
        f"<tfoot>{row('a')}": ["unclosed section"],
        "<tr><td>a</tr><tr><td>b</td></td></tr>": ["unclosed cell", "stray end tag"],
        "<td>a<td>b": ["unclosed cell", "cell outside a row"],
        f"{row('a')}<th>b</th>": ["cell outside a row"],
        "<tr><td>a</th></tr>": ["unclosed cell", "stray end tag"],
    }
    html = f"<thead>{row('a', tag='th')}</thead><tbody>{row(1, 2)}{row(3)}</tbody><tfoot></tfoot>"
    missing_end_tag = [
        html[: tag.start()] + html[tag.end() :] for tag in re.finditer(r"</\w+>", html)
    ]
    well_formed = [html, "<tr><td title='<td>' lang=\"</tr>\">a</td></tr>"]
    tables = [
        (inner, f"<table>{inner}</table>")
        for inner in (*expected_errors, *missing_end_tag, *well_formed)
    ]
    df = spark.createDataFrame(tables, "inner string, html string")
    actual = group_rows(collect_dicts(page_tables.damaged_table_rows(df)), "inner")
    assert actual.keys() == {*expected_errors, *missing_end_tag}
    assert {
        inner: actual[inner][0]["damage"] for inner in expected_errors
    } == expected_errors
    assert [record["cells"] for record in actual["<td>a<td>b"]] == [["a", "b"]]


def test_entity_decoding_matches_html_unescape(spark):
    texts = [f"1&{name}5" for name in html5]
    texts += [
        "a&nbsp",
        "&amp;comma; &notin; &notit; R&D & &; &#65 &#x42x &unknown; &&lt;&percnt;",
    ]
    texts += ["&nbsp;&amp;nbsp;&nbsp;", "&&nbsp;amp; &not&nbsp;in; &#66&nbsp;5;"]
    df = spark.createDataFrame([(f"<table>{row(*texts)}",)], "html string")
    actual = dict(zip(texts, page_tables.table_rows(df).first().cells))
    assert actual == {text: unescape(text).strip() for text in texts}


def test_bulletin_prices_match_html_parser(spark, data_dir):
    pages = read_rows(data_dir, "bulletin_pages")
    expected = [record for page in pages for record in plain.bulletin_prices(page)]
    assert len(expected) > len(pages)
    assert_same_rows(queries.extract_bulletin_prices(spark, data_dir), expected)


@pytest.mark.parametrize(
    "source, table, header_line",
    [(price_reports, "report_lines", 5), (exchange_rates, "fx_lines", 1)],
)
def test_every_data_line_yields_record_or_issue(
    spark, data_dir, source, table, header_line
):
    year_args = [range(1900, 2100)] if source is exchange_rates else []
    result = source.extract(load(spark, data_dir, table), *year_args)
    issues = {
        tuple(map(int, location.split()[1::2])): issue
        for issue, location in result.issues.collect()
    }
    rejected_files = {file_id for file_id, line_no in issues if line_no <= header_line}
    line_keys = [
        (line["file_id"], line["line_no"]) for line in read_rows(data_dir, table)
    ]
    expected = sorted(
        key
        for key in line_keys
        if key[1] > header_line and key[0] not in rejected_files
    )
    issue_keys = [key for key in issues if key[0] not in rejected_files]
    assert (
        sorted(collect_sorted_tuples(result.records, "file_id", "line_no") + issue_keys)
        == expected
    )


def test_every_table_row_yields_record_or_issue(spark, data_dir):
    def count_expected(table, predicate):
        pages = (plain.Page(page["html"]).rows() for page in read_rows(data_dir, table))
        return sum(max(sum(map(predicate, rows)), 1) for rows in pages)

    diesel_result = diesel.extract(load(spark, data_dir, "diesel_pages"))
    fertilizer_result = fertilizer.extract(
        load(spark, data_dir, "fertilizer_pages"), range(1900, 2100)
    )
    expected_diesel_count = count_expected(
        "diesel_pages", lambda table_row: table_row.section == "tbody"
    )
    assert diesel_result.n_records + diesel_result.n_issues == expected_diesel_count
    assert fertilizer_result.n_records + fertilizer_result.n_issues == count_expected(
        "fertilizer_pages", lambda _: 1
    )


def accepted(messages):
    schema = StructType.fromDDL(RECORD_SCHEMA)
    records = {
        row["message_id"]: plain.message_record(row["payload"], schema)
        for row in messages
    }
    return [{"message_id": key} | record for key, record in records.items() if record]


def test_landed_records_match_json_module(spark, data_dir):
    expected = accepted(read_rows(data_dir, "landed_records"))
    assert_same_rows(load_landed_records(spark, data_dir), expected)


def test_edge_case_payloads_match_json_module(spark):
    fields = [
        '"price": "-12.5", "tax": "1,5", "uv": 1e2, "humidity": "1e2", "rainfall": " 1"',
        '"price": true, "tax": [1], "uv": {"a": 1}, "product": 5, "district": {"a": "b"}',
        '"year_num": 2024.0, "Price": 3, "other": {"price": 4}, "product": " \\u00f1\\n"',
        '"year_num": "2024", "price": 1, "price": 2, "station": null',
        '"year_num": 99999999999, "price": 12345678901234567890123',
        '"price": NaN',
        '"price": 1,',
        '"extractor": 7',
    ]
    payloads = [f'{{"extractor": "fx", {text}}}' for text in fields]
    valid = '{"extractor": ""}'
    payloads += [
        f" {valid}\n",
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    payloads += [
        valid[:-1],
        valid + "}",
        valid.replace('"', "'"),
        "{}",
        "null",
        "7",
        "",
        None,
    ]
    suffixes = ['],"x":[1', '],"complete":true} junk', f'],"records":[{valid}']
    payloads += [valid + suffix for suffix in suffixes]
    payloads += [f"{valid},{valid}]}} junk", f'{valid}],"records":[{valid},{valid}']
    messages = [
        {"message_id": i, "landed_at": datetime(2025, 1, 1), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    parsed_df = parse_messages(make_input_df(spark, "landed_records", messages))
    assert len(accepted(messages)) == 6
    valid_df = parsed_df.filter("reason IS NULL").drop("landed_at", "payload", "reason")
    assert_same_rows(valid_df, accepted(messages))
