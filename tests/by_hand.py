"""Naive reference implementations of logic that SQL cannot express, using Python's built-in CSV and HTML parsers."""

import csv
import io
import math
import re
import statistics
from collections import defaultdict
from decimal import Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from maisonry.market import COVERED_DEPARTMENTS, TERMS
from maisonry.sources.rate_pages import FALLBACK_RATES
from maisonry.sources.sale_files import REGISTER_COLUMNS


def haversine_km(latitude, longitude, other_latitude, other_longitude):
    lat1 = np.radians(latitude)
    lat2 = np.radians(other_latitude)
    delta_lon = np.radians(longitude - other_longitude)
    haversine = (
        np.sin((lat1 - lat2) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(haversine)))


def parse_files(files: list[dict]) -> list[dict]:
    """Parse the fetched files that have a valid path and return them oldest first, each with its ``lines``."""
    parsed = []
    for file in sorted(files, key=lambda file: (file["fetched_at"], file["file_id"])):
        if match := re.fullmatch(
            r"([0-9]{4})/communes/([^/]+)/([^/]+)\.csv", file["path"]
        ):
            text = (file["content"] or b"").decode("utf-8-sig", "replace")
            header, *body = [
                fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
            ] or [[]]
            records = [
                dict(zip(header, fields)) for fields in body if "code_commune" in header
            ]
            lines = [
                {name: record.get(name) or None for name in REGISTER_COLUMNS}
                for record in records
            ]
            parsed.append(
                {
                    **file,
                    "annee": int(match[1]),
                    "departement": match[2],
                    "code": match[3],
                    "lines": lines,
                }
            )
    return parsed


def compute_file_prices(files: list[dict]) -> list[dict]:
    """Compute the price rows for each parsed file, preserving file order."""

    def parse_number(text: str) -> float:
        is_numeric = re.fullmatch(
            r"[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return float(text.replace(",", ".")) if is_numeric else math.nan

    groups = defaultdict(list)
    for file in (file for file in files if file["departement"] in COVERED_DEPARTMENTS):
        for line in file["lines"]:
            code, _, _, nature, property_type, price, area = (
                (text or "").strip() for text in line.values()
            )
            is_dwelling_sale = (
                code
                and nature == "Vente"
                and property_type in ("Appartement", "Maison")
            )
            if (
                is_dwelling_sale
                and 9 <= parse_number(area) <= 1000
                and 300 <= parse_number(price) / parse_number(area) <= 50000
            ):
                groups[
                    file["file_id"], code, file["annee"], property_type.lower()
                ].append(parse_number(price) / parse_number(area))
    return [
        {
            **dict(zip(("file_id", "code_insee", "annee", "type_bien"), key)),
            "prix_m2_moyen": round(statistics.fmean(values), 2),
            "prix_m2_median": Decimal(f"{statistics.median(values):.2f}"),
            "nb_transactions": len(values),
        }
        for key, values in groups.items()
        if len(values) >= 3
    ]


class _TableTreeParser(HTMLParser):
    """HTML parser that builds a tree of table elements, with text stored in leaf nodes."""

    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def close_inside_table(self, tags):
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag in tags:
                del self.path[depth:]
                return
            if self.path[depth].tag == "table":
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr"):
            self.handle_endtag("td")
            self.handle_endtag(tag)
        if tag in ("td", "th", "tr", "table"):
            self.path.append(SubElement(self.path[-1], "td" if tag == "th" else tag))

    def handle_endtag(self, tag):
        self.close_inside_table(
            {"th": ["td"], "thead": ["tr"], "tbody": ["tr"]}.get(tag, [tag])
        )

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def deduplicate_pages(pages: list[dict]) -> list[dict]:
    return sorted(
        {page["page_id"]: page for page in pages}.values(),
        key=lambda p: (p["fetched_at"], p["page_id"]),
    )


def extract_table_rows(page: dict) -> list[dict]:
    parser = _TableTreeParser()
    parser.feed(page["html"] or "")
    parser.close()
    return [
        {
            "page_id": page["page_id"],
            "table_no": table_no,
            "row_no": row_no,
            "cells": [
                "".join(fragment.strip() for fragment in cell.itertext())
                for cell in row.iter("td")
            ],
            "is_rate_table": bool(
                re.search("(15|20|25) ans", "".join(table.itertext()))
            ),
        }
        for table_no, table in enumerate(parser.path[0].iter("table"), 1)
        for row_no, row in enumerate(table.iter("tr"), 1)
    ]


def extract_rate_quotes(page: dict) -> list[dict]:
    quotes = []
    for row in extract_table_rows(page):
        label, *value_cells = row.pop("cells") or [""]
        raw_rates = [
            text
            for cell in value_cells
            for text in re.findall(r"([0-9][0-9]?[.,][0-9][0-9][0-9]?)\s*%", cell)[:1]
        ]
        rates = [Decimal(text.replace(",", ".")) for text in raw_rates]
        if row.pop("is_rate_table") and rates:
            min_rate, *_, max_rate = sorted(rates) if rates[1:] else (None, None)
            rate_fields = {
                "source": page["source"],
                "taux_moyen": rates[0],
                "taux_min": min_rate,
                "taux_max": max_rate,
            }
            quotes += [
                {**row, "duree_ans": term, **rate_fields}
                for term in TERMS
                if str(term) in label
            ]
    return quotes


def extract_rate_rows(pages: list[dict]) -> list[dict]:
    """Return all rate rows produced by the pages, in upsert order."""
    fallback_rates = [
        {name: Decimal(str(value)) for name, value in rate._asdict().items()}
        for rate in FALLBACK_RATES
    ]
    return [
        {
            "date_obs": page["fetched_at"].date().replace(day=1),
            "duree_ans": int(rate["duree_ans"]),
            "source": rate.get("source", f"{page['source']}_manual"),
            **{
                name: rate.get(name)
                for name in ("taux_moyen", "taux_min", "taux_max", "taux_usure")
            },
            "scraped_at": page["fetched_at"],
        }
        for page in deduplicate_pages(pages)
        for rate in extract_rate_quotes(page) or fallback_rates
    ]


def keep_last_per_key(rows: list[dict], key: tuple[str, ...]) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())
