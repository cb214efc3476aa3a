"""Row-by-row reference extractors using the standard library's CSV, HTML and JSON parsers."""

import csv
import json
import re
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser
from statistics import fmean

from marketlens.vocabulary import MONTH_ABBREVIATIONS, MONTH_NAMES
from tests.support import group_rows


def number(text, drop=""):
    text = (
        "".join(char for char in text or "" if char not in drop)
        .strip()
        .replace(",", ".")
    )
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def parse_date(text, *date_formats):
    for date_format in date_formats:
        try:
            return datetime.strptime(text or "", date_format).date()
        except ValueError:
            pass
    return None


def date_or_none(year, month, day):
    try:
        return date(year, month, int(day))
    except ValueError:
        return None


def calendar_fields(obs_date):
    return {
        "obs_date": obs_date,
        "month_name": MONTH_NAMES[obs_date.month - 1],
        "year_num": obs_date.year,
    }


def _data_lines(lines, header_line, delimiter, required_columns):
    def parse_line(line):
        return next(csv.reader([line["line_text"]], delimiter=delimiter))

    headers = {
        line["file_id"]: parse_line(line)
        for line in lines
        if line["line_no"] == header_line
    }
    for line in lines:
        header = headers.get(line["file_id"], [])
        if line["line_no"] > header_line and set(required_columns) <= set(header):
            fields = dict(zip(header, parse_line(line)))
            row_key = {"file_id": line["file_id"], "line_no": line["line_no"]}
            yield row_key, [fields.get(name) or None for name in required_columns]


def price_reports(lines, lenient=False):
    required_columns = [
        "Fecha inicio",
        "Precio promedio",
        "Producto",
        "Sector",
        "Variedad",
        "Calidad",
    ]
    for row_key, (obs_date, price_text, *rest) in _data_lines(
        lines, 5, ";", [*required_columns, "Tipo punto monitoreo"]
    ):
        obs_date = parse_date(obs_date, "%d-%m-%Y", "%d/%m/%Y")
        price = number(price_text, ".")
        if lenient:
            cleaned_text = re.sub("[^0-9,]", "", price_text or "")
            is_parseable = cleaned_text.strip(",") and cleaned_text.count(",") <= 1
            price = int(float(cleaned_text.replace(",", "."))) if is_parseable else None
        if obs_date and price is not None:
            text_fields = dict(
                zip(["product", "district", "variety", "quality", "channel"], rest)
            )
            date_fields = (
                {"obs_date": obs_date} if lenient else calendar_fields(obs_date)
            )
            yield row_key | date_fields | text_fields | {"price": price}


def exchange_rates(lines):
    required_columns = ["Fecha", "Último", "% var.", "Apertura", "Máximo", "Mínimo"]
    for row_key, (obs_date, price, change, *rest) in _data_lines(
        lines, 1, ",", required_columns
    ):
        obs_date = parse_date((obs_date or "").strip(), "%d.%m.%Y")
        if obs_date and obs_date.year in (2024, 2025):
            numeric_fields = {
                "price": number(price, ".") or 0.0,
                "variation": number(change, "%") or 0.0,
            }
            text_fields = dict(zip(["open_text", "high_text", "low_text"], rest))
            yield row_key | {"product": "usd_clp"} | calendar_fields(
                obs_date
            ) | numeric_fields | text_fields


@dataclass
class Row:
    section: str | None
    cells: list = field(default_factory=list)

    def texts(self, *tags):
        return [
            text.strip() for tag, text in self.cells if tag in (tags or ("td", "th"))
        ]


class Page(HTMLParser):
    """HTML table parser that stores a ``(css_classes, rows)`` tuple per table in ``tables``."""

    def __init__(self, html):
        super().__init__()
        self.tables, self.outer = [], []
        self.table = self.section = self.row = self.cell = None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        if tag == "table":
            self.outer.append((self.table, self.section, self.row, self.cell))
            self.table, self.section, self.row, self.cell = [], None, None, None
            self.tables.append((dict(attributes).get("class", "").split(), self.table))
        elif tag in ("thead", "tbody", "tfoot"):
            self.section, self.row, self.cell = tag, None, None
        elif tag in ("tr", "td", "th") and self.outer:
            if tag == "tr" or not self.row:
                self.row, self.cell = Row(self.section), None
                self.table.append(self.row)
            if tag != "tr":
                self.cell = [tag, ""]
                self.row.cells.append(self.cell)

    def handle_endtag(self, tag):
        if tag == "table" and self.outer:
            self.table, self.section, self.row, self.cell = self.outer.pop()
        elif tag in ("thead", "tbody", "tfoot"):
            self.section = self.row = self.cell = None
        elif tag == "tr":
            self.row = self.cell = None
        elif tag in ("td", "th"):
            self.cell = None

    def handle_data(self, text):
        if self.cell:
            self.cell[1] += text

    def rows(self):
        return [row for _, rows in self.tables for row in rows]


def table_rows(page):
    for table_no, (_, rows) in enumerate(Page(page["html"]).tables, 1):
        for row_no, row in enumerate(rows, 1):
            if row.cells:
                row_key = {
                    "page_id": page["page_id"],
                    "table_no": table_no,
                    "row_no": row_no,
                }
                yield row_key | {"is_header": not row.texts("td"), "cells": row.texts()}


def bulletin_prices(page):
    for row in table_rows(page) if page["http_status"] == 200 else ():
        product, quality, price, remark = (
            text or None for text in [*row["cells"], "", "", ""][:4]
        )
        if product and number(price, "$.") is not None:
            row_key = {name: row[name] for name in ("page_id", "table_no", "row_no")}
            fields = {
                "product": product,
                "quality": quality,
                "price": number(price, "$."),
            }
            yield row_key | {"fetched_at": page["fetched_at"]} | fields | {
                "remark": remark
            }


def diesel(page):
    body_rows = [
        row.texts("td") for row in Page(page["html"]).rows() if row.section == "tbody"
    ]
    date_pattern = rf"([^-]*)-([0-9]+|{'|'.join(MONTH_ABBREVIATIONS)})-([0-9]+)"
    weeks = [
        (
            row_no,
            re.fullmatch(date_pattern, cells[0].lower()),
            number("+" + cells[4], ".,") or 0.0,
        )
        for row_no, cells in enumerate(body_rows, 1)
        if cells[4:5] not in ([], [""])
    ]
    for (row_no, date_match, price), (_, prev_date_match, prev_price) in zip(
        weeks, [*weeks[1:], (0, None, 0)]
    ):
        if date_match:
            month = (
                int(date_match[2])
                if date_match[2].isdigit()
                else MONTH_ABBREVIATIONS.index(date_match[2]) + 1
            )
            year = int(date_match[3]) + 2000 * (int(date_match[3]) < 100)
            yield {
                "page_id": page["page_id"],
                "row_no": row_no,
                "product": "petroleo",
                "obs_date": date_or_none(year, month, date_match[1]),
                "month_name": dict(enumerate(MONTH_NAMES, 1)).get(month),
                "year_num": year,
                "price": price,
                "variation": price - prev_price if prev_date_match else 0.0,
                "tax": 0.19 * price,
            }


def _fertilizer_months(page, rows, find_month):
    for row_no, cells in enumerate(rows, 1):
        month_match = len(cells) >= 3 and find_month(cells[0])
        if month_match and number(cells[1], ".") is not None:
            month_name = dict(zip(MONTH_ABBREVIATIONS, MONTH_NAMES)).get(
                month_match[1], month_match[1] + "."
            )
            row_key = {
                "page_id": page["page_id"],
                "row_no": row_no,
                "fertilizer": page["fertilizer"],
            }
            date_fields = {"year_num": int(month_match[2]), "month_name": month_name}
            yield row_key | date_fields, number(cells[1], "."), number(cells[2], "%")


def fertilizer_prices(page):
    def find_month(text):
        return re.search(r"([a-z]{3})\.?\s+([0-9]{4})", text.lower())

    rows = [row.texts() for row in Page(page["html"]).rows()]
    for record, price, change in _fertilizer_months(page, rows, find_month):
        if record["year_num"] in (2024, 2025):
            yield record | {
                "price": price,
                "price_whole": round(price),
                "variation": change or 0.0,
            }


def fertilizer_history(page):
    find_month = re.compile(
        rf"({'|'.join(MONTH_ABBREVIATIONS)})\.\s+([0-9]{{4}})"
    ).match
    rows = [
        row.texts("td") for _, rows in Page(page["html"]).tables[:1] for row in rows
    ]
    for record, price, change in _fertilizer_months(page, rows, find_month):
        yield record | {"price": int(price), "variation": change}


def _station_readings(page):
    required_columns = ["Fecha Hora", "Temp. promedio aire", "Precipitación horaria"]
    tables = [
        rows
        for classes, rows in Page(page["html"]).tables
        if "tabla_paginada" in classes
    ]
    rows = tables[0] if tables and page["http_status"] == 200 else []
    headers = [row.texts() for row in rows if row.section == "thead"]
    if len(headers) > 1 and set(required_columns) <= set(headers[1]):
        for row in rows[len(headers) :]:
            timestamp, temperature, rain = map(
                dict(zip(headers[1], row.texts())).get, required_columns
            )
            obs_date = parse_date((timestamp or "")[:10], "%d-%m-%Y")
            yield {
                "key": (page["station_id"], obs_date),
                "values": (number(temperature), number(rain)),
            }


def station_weather(pages, stations):
    stations_by_id = {station["station_id"]: station for station in stations}
    readings = (reading for page in pages for reading in _station_readings(page))
    for (station_id, obs_date), daily_readings in group_rows(readings, "key").items():
        columns = zip(*(reading["values"] for reading in daily_readings))
        temperatures, rain = (
            [value for value in column if value is not None] for column in columns
        )
        yield {
            "station_id": station_id,
            "obs_date": obs_date,
            "station": stations_by_id.get(station_id, {}).get("station"),
            "district": stations_by_id.get(station_id, {}).get("district"),
            **(
                calendar_fields(obs_date)
                if obs_date
                else {"month_name": None, "year_num": 0}
            ),
            "temperature": fmean(temperatures or [0]),
            "rainfall": sum(rain, 0.0),
        }


def climate(page):
    tables = Page(page["html"]).tables if page["http_status"] == 200 else []
    rows = tables[0][1] if tables else []
    month_headers = [name.title() for name in MONTH_NAMES]
    headers = next(
        (row.texts() for row in rows if set(row.texts("th")) & set(month_headers)),
        month_headers,
    )
    headers = ["day", *headers] if headers[0] in month_headers else headers
    for cells in (row.texts("td") for row in rows):
        for header, value in zip(headers, map(number, cells)):
            if (
                header in month_headers
                and value is not None
                and re.fullmatch("[+-]?[0-9]+", cells[0])
            ):
                year = page["page_year"]
                month = month_headers.index(header) + 1
                yield {
                    "page_id": page["page_id"],
                    "district": page["district"],
                    "year_num": year,
                    "month_name": header.lower(),
                    "day_num": int(cells[0]),
                    "obs_date": date_or_none(year, month, cells[0]),
                    "uv": value if page["kind"] == "uv" else None,
                    "humidity": value if page["kind"] == "humidity" else None,
                }


def message_record(payload, schema):
    """Parse a JSON payload into a record cast to ``schema``, or return None if it is invalid."""
    try:
        fields = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(fields, dict) or not isinstance(fields.get("extractor"), str):
        return None

    def try_cast(value, data_type):
        if data_type == "string":
            return value if isinstance(value, str) else None
        if data_type == "int":
            return int(value) if re.fullmatch("[+-]?[0-9]{1,9}", str(value)) else None
        is_decimal_string = isinstance(value, str) and re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?", value
        )
        return (
            float(value) if is_decimal_string or type(value) in (int, float) else None
        )

    return {
        f.name: try_cast(fields.get(f.name), f.dataType.simpleString()) for f in schema
    }
