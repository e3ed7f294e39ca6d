"""Small synthetic input tables. All names, tax IDs and malformed responses are fictitious."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DAY = pa.date32()
_MONEY = pa.decimal128(18, 2)
_POINTS = pa.decimal128(6, 2)
_TIME = pa.timestamp("us", "UTC")

SCHEMAS = {
    "deal_pages": dict(
        page_id=_ID, run_id=_ID, page_no=_INT, fetched_at=_TIME, payload=_TEXT
    ),
    "listing_pages": dict(
        page_id=_ID,
        run_id=_ID,
        list_type=_INT,
        page_no=_INT,
        fetched_at=_TIME,
        payload=_TEXT,
    ),
    "rating_details": dict(
        response_id=_ID, run_id=_ID, stir=_TEXT, fetched_at=_TIME, payload=_TEXT
    ),
    "tender_results": dict(
        deal_id=_ID,
        start_cost=_MONEY,
        deal_cost=_MONEY,
        customer_name=_TEXT,
        provider_stir=_TEXT,
        provider_name=_TEXT,
        deal_date=_DAY,
        deal_description=_TEXT,
        participants_count=_INT,
        region=_TEXT,
        scraped_at=_TIME,
    ),
    "companies": dict(
        stir=_TEXT,
        canonical_name=_TEXT,
        raw_names=pa.list_(_TEXT),
        region=_TEXT,
        rating_letter=_TEXT,
        rating_score=_POINTS,
        employee_count=_INT,
        specialist_count=_INT,
        company_type=_TEXT,
        first_seen_at=_TIME,
        rating_fetched_at=_TIME,
        source=_TEXT,
    ),
    "company_ratings": dict(
        rating_id=_ID,
        company_stir=_TEXT,
        criterion_id=_ID,
        raw_value=_TEXT,
        earned_points=_POINTS,
        max_points=_POINTS,
        rating_date=_DAY,
        scraped_at=_TIME,
    ),
    "rating_snapshots": dict(
        snapshot_id=_ID,
        company_stir=_TEXT,
        rating_date=_DAY,
        categories_json=_TEXT,
        indicators_json=_TEXT,
        scraped_at=_TIME,
    ),
    "scrape_logs": dict(
        run_id=_ID,
        source=_TEXT,
        started_at=_TIME,
        finished_at=_TIME,
        status=_TEXT,
        records_found=_INT,
        records_inserted=_INT,
        records_updated=_INT,
        records_skipped=_INT,
        records_failed=_INT,
        last_page_scraped=_INT,
        error_message=_TEXT,
    ),
    "rating_categories": dict(
        category_id=_ID,
        code=_TEXT,
        name_uz=_TEXT,
        name_ru=_TEXT,
        display_order=_INT,
        agency_key=_TEXT,
    ),
    "rating_criteria": dict(
        criterion_id=_ID,
        category_id=_ID,
        code=_TEXT,
        name_uz=_TEXT,
        name_ru=_TEXT,
        source_agency=_TEXT,
        max_points=_POINTS,
    ),
    "keyword_lists": dict(keyword=_TEXT, list_name=_TEXT),
    "region_spellings": dict(spelling=_TEXT, canonical=_TEXT, kind=_TEXT, priority=_ID),
    "letter_spellings": dict(letter=_TEXT, latin=_TEXT),
    "name_abbreviations": dict(short_form=_TEXT, full_form=_TEXT),
    "archived_deals": dict(
        archive_id=_ID,
        customer_name=_TEXT,
        deal_date=_DAY,
        deal_cost=_MONEY,
        region=_TEXT,
    ),
}

SETTINGS = {
    "keyword_lists": [
        ("мост", "construction"),
        ("с.м.р", "construction"),
        ("ko'prik", "construction"),
        ("обед", "non_construction"),
        ("assay", "laboratory"),
        ("narx", "assessor"),
        ("совет", "consultant"),
        ("дозор", "other"),
        ("olvakent", "capital"),
        ("олвакент", "capital"),
    ],
    "region_spellings": [
        ("Олвакент шаҳри", "Олвакент шаҳри", "name", 1),
        ("Мерзақир", "Мерзақир", "name", 2),
        ("Olvakent", "Олвакент шаҳри", "name", 3),
        ("Olvakent viloyati", "Олвакент вилояти", "variant", 4),
        ("Merzaqir viloyati", "Мерзақир", "variant", 5),
        ("Чирвак", "Олвакент вилояти", "district", 6),
    ],
    "letter_spellings": [*zip("коласд", "kolasd"), ("ш", "sh"), ("ё", "yo"), ("'", "")],
    "name_abbreviations": [
        ("shk", "shkola"),
        ("ds", "detskiy sad"),
        ("sad", "bog"),
        ("ooo", ""),
    ],
    "rating_categories": [
        (1, "staff", "Jamoa", "Кадры", 1, "mehnat"),
        (2, "finance", "Pul", None, 2, "soliq"),
        (3, "taxes", "Soliq", "Налоги", 2, "soliq"),
        (6, "competitiveness", "Bellashuv", "Торги", 6, "raqobat"),
    ],
}


def at(hour: float) -> datetime:
    """Return the timestamp at the given offset in hours from 2026-03-01 00:00 UTC."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def write_table(path: Path, name: str, rows: list) -> None:
    """Write tuple or dict rows to a Parquet file. Omitted columns default to null."""
    columns = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(input_dir: Path, **tables: list | None) -> str:
    """Write the input tables and return the directory path.

    Unspecified tables use their SETTINGS rows, if any, and are otherwise empty.
    Tables passed as None are skipped.
    """
    for name in SCHEMAS:
        rows = tables.get(name, SETTINGS.get(name, []))
        if rows is not None:
            write_table(input_dir / f"{name}.parquet", name, rows)
    return str(input_dir)


def _serialize_payload(payload) -> str | None:
    return (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )


def page(
    page_id: int, payload, hour: float = 0, run_id: int = 1, page_no: int = 1
) -> dict:
    return dict(
        page_id=page_id,
        run_id=run_id,
        list_type=0,
        page_no=page_no,
        fetched_at=at(hour),
        payload=_serialize_payload(payload),
    )


def response(
    response_id: int, stir: str, payload, hour: float = 0, run_id: int = 21
) -> dict:
    return dict(
        response_id=response_id,
        run_id=run_id,
        stir=stir,
        fetched_at=at(hour),
        payload=_serialize_payload(payload),
    )


def sheet(**agencies: list) -> dict:
    return {
        "success": True,
        "data": {"ballar": {key: {"data": v} for key, v in agencies.items()}},
    }


def record(deal_id, **fields) -> dict:
    """Build a raw construction deal record for a page payload."""
    return {
        "deal_id": deal_id,
        "category_name": "Мост",
        "deal_date": "2026-03-01",
        **fields,
    }


def make_deal(
    deal_id: int, stir: str | None = "1", customer: str | None = "Buyer", **fields
) -> dict:
    """Build a tender_results row with a recent deal date by default."""
    defaults = dict(deal_date=date(2026, 1, 10), start_cost=100, deal_cost=90)
    return dict(
        deal_id=deal_id,
        provider_stir=stir,
        customer_name=customer,
        **(defaults | fields),
    )


def make_company(stir: str, name: str = "FIRM", **fields) -> dict:
    defaults = dict(raw_names=[], company_type="unknown", source="tender")
    return dict(stir=stir, canonical_name=name, **(defaults | fields))


_ABSENT = object()
_STIRS = [
    "900000001",
    "900000002",
    "900000003",
    "000000007",
    "7",
    *map(str, range(100, 130)),
]
_NEW_STIRS = ["555", "556", "557", "558"]
_NAMES = [
    "",
    "MCHJ",
    '"Granit" MCHJ',
    "ООО «Гранит»",
    "гранит  ооо",
    "Nur Usta",
    "nor\tgrand usta llc",
    "Ko'prik XK",
    "Assay Narx",
    "Совет assay",
    "Дозор",
    "Narx Дозор",
    "OOOBEK",
    "ALFA",
    "BETA",
    "Zemirax Chinor Bunyod",
    "Zemirax Chinor Bunyodi",
    "😀 Смайл",
]
_CUSTOMERS = [
    None,
    "",
    "Школа",
    "школа ",
    "OLVAKENT viloyati",
    "Фонд мостов",
    "Сад, Чирвак",
    "Ё",
]
_CUSTOMER_NAME_VARIANTS = [
    "SHK.",
    "ООО «Shkola»",
    "ООО",
    "—",
    "Y'o",
    "Школа №2",
    "😀 ²",
]
_DESCRIPTIONS = [
    None,
    "",
    "Мост",
    "МОСТ, Мерзақир",
    "С.М.Р.",
    "сХмХр",
    "обед на мосту",
    "мост" * 50,
]
_REGIONS = [
    None,
    None,
    "",
    "Olvakent",
    "olvakent",
    "Олвакент шаҳри",
    "Merzaqir viloyati",
    "Чирвак",
]
_DAYS = [
    None,
    "2004-05-06",
    "2022-03-01",
    "2025-03-14",
    "2025-03-15",
    "2025-09-14",
    "2025-09-15",
    "2026-02-28",
    "2026-03-01",
    "2027-01-31",
]
_COSTS = [
    None,
    "0",
    "-5",
    "200",
    "199.99",
    "2.50",
    "500000000",
    "500000000.50",
    "2500000000000",
]
_SCORES = [None, "0", "1", "2.50", "12.25", "40", "99.99"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>busy</html>",
    '[{"deal_id": 1',
    "[] and more",
    "[]",
    "{}",
    "null",
    "3",
]


class _MessyDataGenerator(Random):
    """Generate rows from small value pools to force duplicate keys and ties and cover every rule."""

    def decimal(self, texts: list) -> Decimal | None:
        text = self.choice(texts)
        return text and Decimal(text)

    def day(self, texts: list) -> date | None:
        text = self.choice(texts)
        return text and date.fromisoformat(text)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def json_object(self, **fields):
        present_fields = {
            name: value for name, value in fields.items() if value is not _ABSENT
        }
        return self.mostly(
            present_fields, [None, 3, "text", '{"deal_id": 1}', [], {}], 0.05
        )

    def stir(self):
        edge_cases = [_ABSENT, None, "", " 555 ", 556, "1234567890"]
        return self.mostly(self.choice(_STIRS[:12] + _NEW_STIRS), edge_cases)

    def name(self):
        return self.mostly(
            self.choice(_NAMES), [_ABSENT, None, "я" * 501, "ООО " * 130 + "Я"]
        )

    def raw_names(self):
        return self.mostly(
            self.choices([None, *_NAMES], k=self.choice([0, 1, 2])), [None]
        )

    def deal_record(self):
        cost_edge_cases = [
            _ABSENT,
            None,
            " 7.005 ",
            "1,5",
            "",
            "1" * 17,
            5000,
            -3.5,
            123456789012.34,
        ]
        date_edge_cases = [
            _ABSENT,
            "2026-02-30T00:00:00",
            "01.03.2026",
            "2026-3-1",
            "2026-03-01 10:00",
        ]
        return self.json_object(
            deal_id=self.mostly(
                self.randrange(280, 340), [_ABSENT, None, " 300 ", "L-1", 2**63]
            ),
            start_cost=self.mostly(self.choice([100, 200.5]), cost_edge_cases),
            deal_cost=self.mostly(self.choice([90, 99.99]), cost_edge_cases),
            customer_name=self.choice(_CUSTOMERS),
            provider_inn=self.stir(),
            provider_name=self.name(),
            deal_date=self.mostly(f"{self.choice(_DAYS)}T10:15:00", date_edge_cases),
            category_name=self.choice(_DESCRIPTIONS),
            participants_count=self.mostly(
                self.randrange(4), [_ABSENT, None, "2-3", "2", 2.5]
            ),
            total_count=self.mostly(
                self.choice([100, 161]), [_ABSENT, None, "many", 900.5]
            ),
        )

    def listing(self):
        companies = [
            self.json_object(
                inn=self.stir(),
                name=self.name(),
                rating=self.mostly(
                    self.choice("ABC"), [_ABSENT, None, None, "отозван"], 0.4
                ),
                sumbal=self.mostly(
                    self.randrange(99), [_ABSENT, None, " 7.005", "—", 1e4], 0.4
                ),
                viloyat_name=self.choice([_ABSENT, *_REGIONS]),
            )
            for _ in range(6)
        ]
        return {
            "data": {
                "total": self.randrange(50),
                "data": self.mostly(companies, [[], "none"]),
            }
        }

    def indicator(self):
        return self.json_object(
            key=self.choice(
                [
                    _ABSENT,
                    "",
                    "c1",
                    "c2",
                    "new",
                    "mehnat_total_workers",
                    "mehnat_engineers",
                ]
            ),
            nomi_ru=self.choice([_ABSENT, None, "", " Новый  Балл ", "Я" * 120]),
            nomi_uz=self.choice([_ABSENT, "", "mehnat engineers"]),
            nomi=self.choice([_ABSENT, "Nom"]),
            ball=self.choice([_ABSENT, None, 1, 2.345, " 3.5 ", "1,5", 10000]),
            max_ball=self.choice([None, 0, 5.0, "—"]),
            qiymat=self.choice(
                [_ABSENT, None, "391.9", 12, 5.0, "0", "-4", "yoq", "9" * 12]
            ),
            masul_ru=self.choice([_ABSENT, None, "Офис"]),
        )

    def rating_sheet(self):
        agencies = {
            key: self.json_object(
                data=self.mostly([self.indicator() for _ in range(3)], ["shut"])
            )
            for key in self.sample(["soliq", "mehnat", "tabiat", "raqobat"], 3)
        }
        data = self.mostly(
            {"inn": "1", "ballar": agencies}, [None, {}, {"inn": 1}, {"ballar": []}]
        )
        return {"success": self.mostly(True, [False, "true", 1]), "data": data}

    def deal_records(self) -> list:
        return [self.deal_record() for _ in range(8)]

    def deal_page(self, page_id: int, payload) -> dict:
        return page(
            page_id, payload, self.hour(), self.randint(1, 5), self.randint(1, 6)
        )

    def listing_page(self, page_id: int, payload) -> dict:
        return page(page_id, payload, self.hour(), self.randint(11, 12))

    def sheet_response(self, response_id: int, payload) -> dict:
        stir = self.choice([*_STIRS[:10], "555", "404"])
        return response(response_id, stir, payload, self.hour())

    def landed(self, make_row, make_payload, count: int) -> list[dict]:
        rows = [
            make_row(n, self.mostly(make_payload(), _MALFORMED_PAYLOADS, 0.2))
            for n in range(count)
        ]
        return self.sample(rows + rows[:4], count + 4)

    def hour(self) -> float:
        return self.choice([0, 0.5, 1, 23.99, 24, 800])


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate a full set of input tables with nulls, ties, duplicates and malformed responses."""
    rng = _MessyDataGenerator(seed)
    choice = rng.choice
    company_types = [
        None,
        "unknown",
        "unknown",
        "contractor",
        "contractor",
        "laboratory",
        "other",
    ]
    rating_dates = [date(2025, 1, 5), date(2025, 6, 5), date(2026, 3, 1)]
    rating_keys = [
        (s, c, d)
        for s in [*_STIRS[:8], "404"]
        for c in range(1, 9)
        for d in rating_dates
    ]
    return {
        "tender_results": [
            (
                n,
                rng.decimal(_COSTS),
                rng.decimal(_COSTS),
                choice(_CUSTOMERS),
                choice([None, "404", *_STIRS[:3] * 6, *_STIRS[:25]]),
                choice([None, *_NAMES]),
                rng.day(_DAYS),
                choice(_DESCRIPTIONS),
                choice([None, 0, 1, 2, 40]),
                choice(_REGIONS),
                choice([None, at(-5)]),
            )
            for n in range(300)
        ],
        "companies": [
            (
                stir,
                name.upper(),
                rng.raw_names(),
                choice(_REGIONS),
                choice([None, "", "A", "AA", "BB", "b"]),
                rng.decimal(_SCORES),
                choice([None, 12]),
                choice([None, 5]),
                choice(company_types),
                at(-900),
                choice([None, at(9000)]),
                choice([None, "tender", "rating", "both"]),
            )
            for stir, name in zip(_STIRS, rng.sample(_NAMES * 2, len(_STIRS)))
        ],
        "company_ratings": [
            (
                n,
                stir,
                criterion_id,
                choice([None, "x"]),
                rng.decimal(_SCORES),
                rng.decimal(_SCORES),
                rating_date,
            )
            for n, (stir, criterion_id, rating_date) in enumerate(
                rng.sample(rating_keys, 130)
            )
        ],
        "rating_criteria": [
            (n, category_id, f"c{n}", "Ш" * 20 * n, None, None, 5)
            for n, category_id in enumerate([1, 2, 6, 6, 6, 3, 99], start=1)
        ],
        "rating_snapshots": [
            (n, stir, choice(rating_dates), choice([None, "{}"]), '{"a": 1}', at(9000))
            for n, stir in enumerate(_STIRS[:10])
        ],
        "scrape_logs": [
            dict(
                run_id=n,
                source=source,
                started_at=at(-n),
                status=status,
                last_page_scraped=last_page,
            )
            for n, source, status, last_page in [
                (1, "tender", "failed", 2),
                (2, "tender", "running", None),
                (3, "tender", "completed", 1),
                (4, "rating_listing", "failed", None),
            ]
        ],
        "deal_pages": rng.landed(rng.deal_page, rng.deal_records, 40),
        "listing_pages": rng.landed(rng.listing_page, rng.listing, 24),
        "rating_details": rng.landed(rng.sheet_response, rng.rating_sheet, 60),
        "archived_deals": [
            (
                n,
                choice([*_CUSTOMERS, *_CUSTOMER_NAME_VARIANTS]),
                None,
                rng.decimal(_COSTS),
                choice(_REGIONS),
            )
            for n in range(60)
        ],
    }
