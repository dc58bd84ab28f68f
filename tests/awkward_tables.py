"""Small synthetic raw tables with a high rate of nulls, duplicates, ties and malformed values."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_tables
from weirhouse.functions.text import NULL_TOKENS
from weirhouse.functions.times import MONTH_NAMES
from weirhouse.schemas import RAW_TABLES, UTILITY_MEASURES

PARAMETERS = {
    **dict.fromkeys(
        (
            "Nitrate",
            "Calcium",
            "Magnesium",
            "Sodium",
            "Chloride",
            "Sulfate",
            "Alkalinity",
        ),
        "mg/L",
    ),
    "Potassium": "mg/L",
    "Dissolved Solids": "mg/L",
    "Specific Conductance": "uS/cm",
    "Arsenic": "µg/L",
    "Lead": "ug/L",
    "NITRATE": "mg/l",
}
EDGE_CASE_RESULTS = [
    "<0.1",
    "< 2",
    " <1 ",
    ">2000",
    ">x",
    "ND",
    " nd",
    "N/A",
    "",
    "4d",
    "1,250",
    "NaN",
    "1e999",
    "7\n",
    "-3",
]
EDGE_CASE_NUMBERS = ["0", "-0", "10", "10.0", " 0.5 ", "1.20E+03", "+7", ".5", "5."]
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    " padded ",
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash\\",
    "Peña",
    "水位",
    "😀",
    "～",
    "#1",
]
UNPARSEABLE_TIMES = [
    "2015",
    "2021-02-30",
    "13/1/2020",
    "2020-1-5",
    "2020-01-05 24:00",
    "2020-01-05T10:00Z",
    "soon",
    "",
]

# Two weather locations are equidistant from the first station. Other coordinates cover the date line and a pole.
WEATHER_LOCATIONS = [(37.0, -120.5), (37.0, -119.5), (40.25, -122.0), (-10.0, 179.5)]
STATION_COORDINATES = [(37.0, -120.0), (0.0, 0.0), (37.5, 120.0), (95.0, 10.0)]
STATION_COORDINATES += [(-10.0, -179.9999), (-10.0, 179.9999), (90.0, 5.0)]

# Dates shortly before the spring and autumn DST transitions in California.
DST_TRANSITION_STARTS = [datetime(2024, 3, 8), datetime(2024, 11, 1)]


def write_edge_case_tables(output_dir: Path, seed: int, unreadable_times: bool) -> str:
    """Write all raw tables. ``unreadable_times`` adds invalid timestamps, which staging rejects and reports must skip."""
    generator = _TestDataGenerator(seed, unreadable_times)
    return write_tables(
        output_dir,
        stations=generator.rows(generator.register_row, 60),
        period_of_record=generator.rows(generator.coverage_row, 80),
        lab_results=generator.rows(generator.lab_row, 3000),
        field_results=generator.rows(generator.field_row, 600),
        weather_history=generator.rows(generator.history_row, 900),
        weather_polls=generator.polls(),
        postal_lookups=generator.lookups(),
        sector_feed_named=generator.rows(generator.named_row, 200),
        sector_feed_dated=generator.rows(generator.dated_row, 400),
        utility_usage=generator.rows(generator.bill_row, 60),
        catalog_responses=generator.responses(),
        csv_uploads=generator.uploads(),
    )


class _TestDataGenerator(random.Random):
    def __init__(self, seed: int, unreadable_times: bool):
        super().__init__(seed)
        self.unreadable_share = 0.04 if unreadable_times else 0

    def rarely(self, default, edge_cases: list, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def rows(self, row_factory, count: int) -> list[dict]:
        rows = [
            {
                name: self.rarely(value, [None], 0.04)
                for name, value in row_factory().items()
            }
            for _ in range(count)
        ]
        rows += self.choices(rows, k=count // 8)
        self.shuffle(rows)
        return rows

    def time_text(self, ts: datetime | None = None) -> str:
        ts = ts or self.choice(DST_TRANSITION_STARTS) + timedelta(
            minutes=30 * self.randrange(200)
        )
        us_date = f"{ts.month}/{ts.day}/{ts.year}"
        variants = [us_date, f"{us_date} {ts.hour}:{ts:%M}", f"{ts:%m/%d/%Y %H:%M:%S}"]
        variants += [
            f"{ts:%Y-%m-%d}",
            f" {ts:%Y-%m-%d %H:%M} ",
            f"{ts:%Y-%m-%dT%H:%M:%S}.000",
        ]
        return self.rarely(
            self.choice(variants), UNPARSEABLE_TIMES, self.unreadable_share
        )

    def any_month(self) -> datetime:
        return datetime(
            self.randrange(2020, 2026), self.randrange(1, 13), self.rarely(1, [17])
        )

    def station(self, ids: range = range(-1, 9)) -> dict:
        clustered_coords = (
            37 + self.randrange(12) * 0.0006,
            -120.2 + self.randrange(12) * 0.0006,
        )
        latitude, longitude = self.rarely(clustered_coords, STATION_COORDINATES, 0.4)
        return {
            "station_id": self.rarely(self.choice(ids), [3], 0.3),
            "station_name": self.rarely("Mill Race", EDGE_CASE_TEXTS, 0.2),
            "station_number": self.choice(["007", "7", "A-7"]),
            "latitude": latitude,
            "longitude": longitude,
            "county_name": self.choice(["North", "north", "South"]),
        }

    def visit(self) -> dict:
        historical_date = datetime(
            self.randrange(2007, 2025), self.choice([1, 12]), self.choice([1, 31])
        )
        return {
            **self.station(),
            "sample_code": self.rarely(f"S{self.randrange(12)}", [""]),
            "sample_date": self.time_text(self.choice([None, historical_date])),
            "sample_depth": self.choice(
                [0.0, 10.0, 0.15, 1e7, 0.0001, 2.5e-5, 1e15, 123456789.125]
            ),
        }

    def register_row(self) -> dict:
        return {
            **self.station(range(2, 40)),
            "sample_count": self.randrange(12),
            "sample_date_min": self.time_text(),
            "sample_date_max": self.time_text(),
        }

    def coverage_row(self) -> dict:
        return {**self.register_row(), "parameter": self.choice(list(PARAMETERS))}

    def lab_row(self) -> dict:
        parameter = self.rarely(self.choice(list(PARAMETERS)), ["Nitrate"], 0.2)
        return {
            **self.visit(),
            "parameter": parameter,
            "result": self.rarely(
                f"{self.lognormvariate(2.3, 0.4):.1f}",
                EDGE_CASE_RESULTS + EDGE_CASE_NUMBERS,
                0.2,
            ),
            "reporting_limit": self.choice([0.0, 0.5, 4.0, 1e-5]),
            "units": self.rarely(PARAMETERS[parameter], ["MG/L", "mg/l", "mg/L "]),
            "method_name": self.choice(["M-1", ""]),
        }

    def field_row(self) -> dict:
        parameter, units = self.choice(
            [("Turbidity", "NTU"), ("Specific Conductance", "uS/cm")]
        )
        return {
            **self.visit(),
            "parameter": parameter,
            "uns_name": units,
            "fdr_result": self.rarely(self.randrange(40) / 4, [-9999.0]),
            "fdr_date_result": self.time_text(),
            "fdr_footnote": self.choice(EDGE_CASE_TEXTS),
        }

    def history_row(self) -> dict:
        start = self.rarely(
            self.choice(DST_TRANSITION_STARTS),
            [datetime(2024, 5, 30), datetime(2024, 7, 1)],
            0.2,
        )
        observed_at = start + timedelta(
            hours=self.randrange(110), seconds=self.rarely(0, [1, 1800])
        )
        lat, lon = self.choice(WEATHER_LOCATIONS)
        return {
            "dt": int(observed_at.replace(tzinfo=UTC).timestamp()),
            "dt_iso": f"{observed_at} {self.rarely('+0000 UTC', ['-0800 PST', 'UTC'])}",
            "lat": lat,
            "lon": lon,
            "temp": round(self.uniform(50, 80), 2),
            "visibility": self.choice([10000.0, 402.5]),
            "pressure": self.randrange(990, 1030),
            "humidity": self.randrange(101),
            "wind_gust": self.rarely(None, [12.5, 30.0], 0.2),
            "rain_1h": self.rarely(None, [0.0, 0.25, 3.1], 0.15),
        }

    def named_row(self) -> dict:
        month = self.any_month()
        return {
            "sector": self.choice(["Homes", "HOMES", "Parks, east", "007"]),
            "month": self.rarely(
                MONTH_NAMES[month.month - 1], ["january", "Jan", "March "]
            ),
            "year": self.time_text(self.any_month()),
            "water_consumption_mgd": self.choice([0.0, 1.5, 1.6, 2.25]),
        }

    def dated_row(self) -> dict:
        month = self.any_month()
        dates = {
            "month_transform": month.month,
            "year": month.year,
            "month_and_year_date": self.time_text(month),
        }
        return {**self.named_row(), **dates}

    def bill_row(self) -> dict:
        amounts = {
            measure: self.choice([2.5, 3.5, 2.7, -2.5, 0.0, 1200.49])
            for measure in UTILITY_MEASURES
        }
        return {"month": self.time_text(self.any_month()), **amounts}

    def residential_row(self, month_key: str, usage_key: str) -> dict:
        month = self.any_month()
        return {
            "month": f"{month:%B}",
            month_key: f"{month.month:02}",
            "year": month.year,
            usage_key: self.choice(EDGE_CASE_NUMBERS),
            "full_date": self.time_text(month),
            "Year": "fiscal",
        }

    def weather_body(self, run_at: datetime) -> str | None:
        observed_at = run_at - timedelta(
            minutes=self.choice([0, 5, 10, 120, 125, -600])
        )
        payload = {
            "coord": {"lon": -120.25, "lat": self.choice([37, 37.5, "north"])},
            "weather": [
                {"id": 800 + n, "main": self.choice(["Rain", "Cléar", 5])}
                for n in range(self.randrange(3))
            ],
            "main": {
                "temp": self.choice([280, 290.5, 301.25, None, "NaN"]),
                "humidity": self.choice([40, 40.5, 99]),
            },
            "wind": self.rarely({"speed": self.randrange(9) / 2}, [None, "calm", [1]]),
            "dt": self.rarely(
                int(observed_at.replace(tzinfo=UTC).timestamp()),
                [None, "1741000000", 1.5],
            ),
            "id": self.rarely(self.choice([11, 12]), [None, "11", 11.5]),
            "name": self.choice([*EDGE_CASE_TEXTS, 12]),
            "rain": {"1h": 0.5},
            "visibility": 10000,
            "cod": self.rarely(200, ["200"]),
        }
        payload.pop(self.choice([*payload, *"abcdefghij"]), None)
        body = json.dumps(payload, indent=self.choice([None, 1]))
        malformed_bodies = [
            None,
            "",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            body.replace("-120.25", "x"),
        ]
        return self.rarely(body, malformed_bodies)

    def polls(self) -> list[dict]:
        rows = []
        for run_index in sorted(set(self.choices(range(90), k=120))):
            run_at = datetime(2025, 3, 8, 22) + timedelta(minutes=5 * run_index)
            for zip_code in self.choices(
                ["01234", "1234", "55555", "77777", "99999"], k=self.randrange(1, 8)
            ):
                delay = self.rarely(
                    self.choice([0, 0.12, 3.000001, 20]),
                    [-7200, -7201, -300, 300, 900],
                    0.2,
                )
                poll = {
                    "run_at": run_at,
                    "zip": zip_code,
                    "status": self.rarely(200, [None, 429]),
                    "extracted_at": self.rarely(
                        run_at + timedelta(seconds=delay), [None], 0.05
                    ),
                    "body": self.weather_body(run_at),
                }
                rows += [poll] * self.rarely(1, [2])
        ids = list(range(len(rows)))
        self.shuffle(ids)
        return [{**row, "poll_id": poll_id} for row, poll_id in zip(rows, ids)]

    def lookups(self) -> list[dict]:
        return [
            {
                "zip": "01234",
                "status": 200,
                "body": '{"name":"Ca\\u00f1ada","lat":37,"lon":-120.5}',
            },
            {
                "zip": "1234",
                "status": 200,
                "body": '{"name":"Textual","lat":"37","lon":-120.5}',
            },
            {"zip": "55555", "status": 200, "body": ' {"lat":36.5,"lon":-119.5}\n'},
            {"zip": "77777", "status": 404, "body": '{"lat":1.5,"lon":2.5}'},
            {"zip": "88888", "status": 200, "body": None},
        ]

    def responses(self) -> list[dict]:
        row_factories = {
            "sector_feed_named": self.named_row,
            "sector_feed_dated": self.dated_row,
            "utility_usage": lambda: {
                **self.bill_row(),
                ":@zone": "007",
                "billing note": self.choice(EDGE_CASE_TEXTS),
            },
            "single_family": lambda: self.residential_row(
                "month_number", "quantity_avg_mm_gal_day"
            ),
            "multi_family": lambda: self.residential_row(
                "month number #", "avg_mm_gal_water_day"
            ),
            "Extra / feed*": lambda: {'a "b", `c`.d ': self.choice(EDGE_CASE_TEXTS)},
            "007": lambda: dict.fromkeys(
                ["", "Note", "note", "_metadata", "batch_file", "two\nlines"], "x"
            ),
            "": lambda: {"dataset": "unnamed"},
        }
        rows = []
        for dataset, row_factory in row_factories.items():
            for page in range(4):
                records = list(map(self.as_record, self.rows(row_factory, 8 * page)))
                body = json.dumps(records, indent=self.choice([None, 1]))
                failures = [
                    (429, body),
                    (None, None),
                    (200, None),
                    (200, body[:-1]),
                    (200, body + "]"),
                    (200, "{}"),
                ]
                failures += [(200, '[{"a":"1"},2]'), (200, '[{"a":"1"},null]')]
                for status, payload in [
                    *self.choices(failures, k=self.randrange(3)),
                    (200, body),
                ]:
                    rows.append(
                        {
                            "dataset": dataset,
                            "url": f"{dataset}?page={page}",
                            "status": status,
                            "body": payload,
                        }
                    )
        rows.append({"dataset": "retired_feed", "url": "gone", "status": 404})
        return [{**row, "response_id": i} for i, row in enumerate(rows)][::-1]

    def as_record(self, row: dict) -> dict:
        return {
            key: self.as_text(value, [None, *NULL_TOKENS])
            for key, value in row.items()
            if self.random() < 0.9
        }

    def as_text(self, value, null_tokens: list) -> str | None:
        return self.choice(null_tokens) if value is None else str(value)

    def csv_text(
        self, columns: list[str], rows: list[dict], word_separator: str
    ) -> str:
        columns = [column for column in columns if self.random() < 0.93] or columns
        self.shuffle(columns)
        line_ending = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer = io.StringIO(newline="")
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(column.replace("_", word_separator) for column in columns)
        for row in rows:
            fields = [
                self.as_text(row.get(column), list(NULL_TOKENS)) for column in columns
            ]
            writer.writerow(self.rarely(fields, [fields[:1], fields[:3]]))
            buffer.write(self.rarely("", [line_ending]))
        return self.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
            self.choice(["", line_ending])
        )

    def uploads(self) -> list[dict]:
        def make_dirty_field_row() -> dict:
            bad_values = [
                {"station_id": "2.5"},
                {"fdr_result": "7,4", "latitude": "4d"},
                {"sample_date": "2/30/2021"},
            ]
            return {**self.field_row(), **self.rarely({}, bad_values, 0.3)}

        def make_site_visit_row() -> dict:
            return {
                "gate open?": self.choice(["true", "FALSE"]),
                "año": self.rarely("2025", ["9223372036854775808"]),
                "bottle #": self.rarely("007", ["1F"]),
                "a-b": None,
            }

        row_factories = {
            "stations": self.register_row,
            "period_of_record": self.coverage_row,
            "lab_results": self.lab_row,
            "field_results": make_dirty_field_row,
            "weather_history": self.history_row,
            "Site visits [new]": make_site_visit_row,
        }
        files = [
            ("Site visits [new]", "a b,a-b,lost\n1,2,3\n"),
            ("Site visits [new]", "spare\n"),
        ]
        files += [
            ("headers_only", "x,y"),
            ("odd_names", ",Note,note,_metadata,fields\n0,a,1,b,c\n"),
        ]
        for dataset, row_factory in row_factories.items():
            columns = list(RAW_TABLES.get(dataset) or make_site_visit_row())
            for num_rows in (0, 1, 12, 30):
                word_separator = (
                    "_"
                    if dataset == "weather_history"
                    else self.choice(["_", " ", " / "])
                )
                files.append(
                    (
                        dataset,
                        self.csv_text(
                            columns, self.rows(row_factory, num_rows), word_separator
                        ),
                    )
                )
            files += [files[-2], (dataset, "")]
        self.shuffle(files)
        return [
            {
                "upload_id": 5 * i - 20,
                "dataset": dataset,
                "file_name": f"file {i % 7}.csv",
                "uploaded_at": datetime(2025, 7, self.randrange(1, 9)),
                "content": content,
            }
            for i, (dataset, content) in enumerate(files)
        ]
