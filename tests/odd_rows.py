"""Seeded synthetic data drawn from small value domains, so that edge cases are frequent.

Keys collide, totals tie or cancel out, values fall on band boundaries, and text is deliberately
corrupted. The data is skewed towards one partner and one product.
"""

import json
from itertools import product as combinations
from random import Random

from tests import builders as make

_AMOUNTS = [
    0,
    0,
    100,
    100,
    100,
    90,
    110,
    110.001,
    130,
    130.001,
    70,
    -100,
    -90,
    0.005,
    5000,
    1e12,
]
_NUMBER_TEXT = [
    "100",
    "100",
    " 110 ",
    "102",
    "1.0005",
    "-2.5e-3",
    "0",
    ".5",
    "+7.",
    "1E2",
]
_BAD_NUMBERS = [None, "", "nan", "1,250.5", "1e20", "\t5", "5 5", "1e", "-", "５"]
_LABELS = [
    None,
    "",
    " ",
    "Tea",
    'Say "hi", \\ too\\',
    "a\nb\r\nc\r",
    "\xa0Ürn\N{EM SPACE} x\t",
]
_MONTHS = [201412, 201501, 201502, 202112, 202201, 202301, 202302, 202312, 202401]
_PERIODS = list(map(str, _MONTHS))
_CODES = ["000001"] * 4 + ["000002", "000003", "000009", "900001", "900002"]
_COUNTRIES = ["102"] * 3 + ["0", "0", "103", "704", "9", "099"]
_SUB_REGIONS = [None, "South Asia", "North America", "West Europe", "Oceania"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    base_tables = (
        _generate_warehouse_tables(rng)
        | _generate_landing_tables(rng)
        | _generate_raw_tables(rng)
        | _generate_reference_tables(rng)
    )
    return base_tables | _generate_incremental_tables(rng)


def _pick_usual_or_edge_case(rng: Random, usual_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.08 else usual_values)


def _generate_warehouse_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice

    def generate_geography() -> dict:
        return {
            "region": pick([None, "Asia", "Europe"]),
            "sub_region": pick(_SUB_REGIONS),
            "fta_name": pick([None, "Pact"]),
        }

    # Key 9 is missing from both dimensions, so its fact rows are orphans until a load reuses the key.
    partners = [
        make.make_partner(key, has_fta=key % 2 == 0, **generate_geography())
        for key in range(1, 9)
    ]
    partners[3] |= {"partner_name": "Land 3", "iso3": "X03"}
    partners[7] |= {"partner_code": "704", "is_home": True}
    grain_keys = list(combinations(_MONTHS, range(1, 10), [1, 2, 3, 4, 5, 9], [1, 2]))
    trade_rows = [
        make_row(
            pick(_AMOUNTS), *grain, net_wgt_kg=pick([None, 0, 5]), qty=pick([None, 1])
        )
        | _pick_usual_or_edge_case(
            rng,
            [{}],
            [
                {"mirror_role": None},
                {"is_reported": False},
                {"hs6_reported": "000001"},
                {"year": 1},
            ],
        )
        for make_row in (make.official, make.mirrored)
        for grain in grain_keys
        if rng.random() < (0.9 if grain[1] == 2 or grain[2] == 1 else 0.25)
    ]
    tariff_types = ["VN_IMPORT_MFN", "VN_IMPORT_PREF", "MKT_EXPORT_MFN"]
    return {
        "dim_partner": partners,
        "dim_commodity": [
            make.make_product(
                key,
                commodity_group=pick([None, "HEAVY", "HEAVY", "TEXTILES"]),
                side=pick([None, "EXPORT", "IMPORT", "BOTH", "BOTH"]),
                code_list=pick([None, "L1", "L2"]),
                expect_kw=pick([None, "", " green  tea", "Tea", "ürn"]),
                old_hs6=pick([None, "900001", "900002", "000001"]),
                split_from=pick([None, [], [None], ["900003", "900003"], ["000002"]]),
            )
            for key in range(1, 9)
        ],
        "country_codes": [
            {"country_code": code, "country_name": code, "tier": tier}
            | {"has_fta": pick([None, True]), **generate_geography()}
            for code, tier in [
                ("102", 1),
                ("103", 1),
                ("104", None),
                ("9", 5),
                ("555", 2),
            ]
        ],
        "fact_trade": trade_rows,
        "fact_tariff": [
            make.rate(
                pick([None, 0, 0.0001, 7.5, 20]), pick([None, 0, 1, 1, 3, -1]), *grain
            )
            for grain in combinations(
                [2015, 2023], [1, 2, 3, 4, 9], [1, 2, 3, 9], tariff_types
            )
            if rng.random() < 0.8
        ],
        "fact_macro": [
            {"date_key": year * 100, "partner_key": key, "indicator_key": indicator}
            | {"value": pick([None, 0, -5, 100, 250.25])}
            for year, key, indicator in combinations(
                range(2020, 2025), range(1, 10), [1, 3, 4]
            )
            if rng.random() < 0.8
        ],
    }


def _generate_landing_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice
    timestamps = [
        "2025-03-01T00:00:00+00:00",
        " 2025-03-09T02:30:00-07:00",
        "2025-02-30T00:00:00",
        None,
    ]
    flags = [None, "True", "TRUE", " false ", "False", "1"]
    landing_rows = [
        make.make_landing_line(
            _pick_usual_or_edge_case(rng, _NUMBER_TEXT, _BAD_NUMBERS),
            pick(["core", "core", "bridge", "mirror", "mirror"]),
            batch_id=_pick_usual_or_edge_case(rng, ["b1", "b2", "B1 "], [None, " "]),
            period=_pick_usual_or_edge_case(
                rng, _PERIODS, [None, "202313", "202300", "202301\n"]
            ),
            year=pick([None, "2023", " x"]),
            flow_code=_pick_usual_or_edge_case(
                rng, ["X", "M", " X "], [None, "x", "RX"]
            ),
            reporter_code=_pick_usual_or_edge_case(rng, _COUNTRIES, [None, "1234"]),
            partner_code=_pick_usual_or_edge_case(rng, _COUNTRIES, [None, "n.e.s."]),
            partner_name=pick(_LABELS),
            is_aggregate_partner=pick(flags),
            hs6=_pick_usual_or_edge_case(rng, _CODES, [None, "90111", "TOTAL"]),
            commodity_desc=pick(_LABELS),
            net_wgt_kg=pick(["5", "0", None, "n/a"]),
            qty=pick(["1", *_BAD_NUMBERS]),
            source_system=pick([None, "feed", "Feed"]),
            extracted_at=pick(timestamps),
            is_reported=pick(flags),
            mirror_role=_pick_usual_or_edge_case(
                rng, ["INFO_EXTRA", "RECON_VN_EXPORT"], [None, ""]
            ),
            hs6_original=pick([None, "", "900001"]),
            maps_to_hs6=_pick_usual_or_edge_case(
                rng, [None, "", " ", "000001"], ["12", "777777"]
            ),
        )
        for _ in range(1500)
    ]
    full_year_rows = [
        make.make_landing_line(period=f"2016{month:02d}", partner_code="0")
        for month in range(1, 13)
    ]
    return {
        "trade_landing": landing_rows
        + full_year_rows
        + [make.make_landing_line()] * 700
    }


def _generate_incremental_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice
    product_keys = [1, 2, 7, 0, -1, 32_768, 32_769, -32_768, 1 << 40]
    trade_rows = [
        pick([make.official, make.mirrored])(
            pick(_AMOUNTS),
            pick([*_MONTHS, 201907]),
            pick(range(1, 10)),
            pick(product_keys),
            pick([1, 2]),
        )
        for _ in range(400)
    ]
    landing_rows = _generate_landing_tables(rng)["trade_landing"][:150]
    return {
        "trade_landing_next": landing_rows,
        "extra_trade": trade_rows + trade_rows[:20],
    }


def _generate_raw_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice

    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() > 0.05}

    def maybe_corrupt_body(row: dict) -> dict:
        return row | {
            "body": _pick_usual_or_edge_case(
                rng, [row["body"]], [None, "", row["body"][:-9]]
            )
        }

    def generate_trade_record():
        fields = make.make_trade_record(
            _pick_usual_or_edge_case(
                rng, [*_AMOUNTS, *_NUMBER_TEXT], [None, "n/a", 1e20, True]
            ),
            period=_pick_usual_or_edge_case(
                rng, [*_MONTHS, "202301"], ["202313", " 202301", None]
            ),
            flowCode=_pick_usual_or_edge_case(rng, ["X", "M"], [None, "RX"]),
            reporterCode=_pick_usual_or_edge_case(rng, [102, "103"], [None, "", "abc"]),
            partnerCode=_pick_usual_or_edge_case(
                rng, [0, 102, " 103 "], [None, "", " 0 "]
            ),
            cmdCode=_pick_usual_or_edge_case(rng, _CODES, [90111, "TOTAL", 900001]),
            partnerDesc=pick(_LABELS),
            cmdDesc=pick([*_LABELS, "long 🚢 " * 50]),
            motCode=_pick_usual_or_edge_case(rng, [0, "0", None], [2100]),
            isReported=pick([True, False, None, "false", 0]),
        )
        return _pick_usual_or_edge_case(
            rng, [drop_random_fields(fields)], [None, 7, "end", []]
        )

    def generate_tariff_response() -> dict:
        observations = [
            make.make_observation(
                _pick_usual_or_edge_case(
                    rng, ["5", "7.12345", "0"], [None, "", ".", "n/a", "1e6"]
                ),
                _pick_usual_or_edge_case(rng, [2015, 2023], [2014, "2022-Q1", None]),
                TARIFFTYPE=pick([None, "MFN", "PREF", "BND"]),
                NOMENCODE=pick([None, "H5", "H6"]),
                TOTALNOOFLINES=pick([None, "", "3", "x"]),
                OBS_VALUE_MEASURE=pick([None, "", "Min &amp; max"]),
                DATATYPE=pick([None, "", "Estimated"]),
            )
            for _ in range(rng.randrange(8))
        ]
        series = {"PARTNER": pick(["000", "102", "999"]), "PRODUCTCODE": pick(_CODES)}
        return make.answer(
            "tariff",
            f"704_{pick(['000', '102', '103'])}_00000{rng.randrange(9)}",
            make.make_tariff_xml(*observations, prefix=pick(["", "d:"]), **series),
            rng.randrange(2),
            combo_type=pick([None, "VN_IMPORT_MFN", "VN_IMPORT_PREF", "ANCHOR"]),
            status=pick(["OK"] * 4 + ["NO_DATA", "FAIL"]),
        )

    def generate_macro_response() -> dict:
        records = [
            drop_random_fields(
                make.make_macro_record(
                    pick([None, 100, 100.4, "100.505", -1.005, 1e30, "n/a"]),
                    indicator=pick(
                        ["PA.NUS.FCRF", {"id": "", "value": "PA.NUS.FCRF"}, {}, "ZZ"]
                    ),
                    country=pick(["X03", {"id": "X02"}, {"value": "Land"}, None]),
                    countryiso3code=pick(["X02", "X03", "", "X02 ", None]),
                    date=pick(["2020", 2021, "2020M06", "n.d."]),
                )
            )
            for _ in range(12)
        ]
        body = _pick_usual_or_edge_case(
            rng, [[{}, records]], [[{}, None], {"message": []}, [{"message": []}]]
        )
        return make.answer(
            "macro", f"request {rng.randrange(20)}", body, rng.randrange(2)
        )

    batch_names = [
        f"{prefix}_{year}_{code_list}"
        for prefix in ("vn_X", "vn_M", "vnbr_X", "mir_102", "mir_103")
        for year, code_list in combinations([2021, 2022], ["L1", "L2"])
    ]
    files = [
        make.make_trade_batch(
            pick(batch_names),
            *[generate_trade_record() for _ in range(30)],
            saved=rng.randrange(3),
        )
        for _ in range(50)
    ]
    trial_records = [generate_trade_record() for _ in range(9)]
    trial_payloads = [
        trial_records,
        {"rows_raw": None, "rows": trial_records, "data": []},
        {"data": trial_records},
        {"count": 0},
    ]
    for index, payload in enumerate(trial_payloads):
        files.append(
            make.make_saved_file(f"trial_{index}", "\ufeff" + json.dumps(payload))
        )
    manifest_entries = {
        "vn_X_2021_L1": {"sha": "0"},
        "vn_M_2021_L1": {},
        "vn_X_2021_L2": None,
    }
    files += [
        make.make_saved_file(f"manifest_L{n % 2 + 1}", manifest_entries)
        for n in range(4)
    ]
    responses = [generate_tariff_response() for _ in range(60)] + [
        generate_macro_response() for _ in range(30)
    ]
    return {
        "trade_batches": list(map(maybe_corrupt_body, files)),
        "feed_responses": list(map(maybe_corrupt_body, responses)),
    }


def _generate_reference_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice
    samples = [
        None,
        "null",
        "{cut off",
        {"primaryValue": 1234567.125},
        {"primaryValue": None, "value": "-1234.5"},
        {"obs": {"TARIFFTYPE": "MFN", "OBS_VALUE": "5.001"}},
        {"obs": {"TARIFFTYPE": "PREF", "OBS_VALUE": 0}},
        {"obs": {"OBS_VALUE": "5"}},
        {
            "countryiso3code": "X02",
            "indicator": "PA.NUS.FCRF",
            "date": "2020",
            "value": 100,
        },
        {
            "countryiso3code": "X09",
            "indicator": "PA.NUS.FCRF",
            "date": 2021,
            "value": "1.5",
        },
        {
            "countryiso3code": "X03",
            "indicator": "PA.NUS.FCRF",
            "date": "2020",
            "value": 0,
        },
    ]
    urls = [
        "https://feed.example/reporter/704/partner/000/product/000001/year/2023/x",
        "https://feed.example/reporter/704/partner/102/product/000001/year/all",
        # These access keys are dummy test values.
        "https://feed.example/?subscription-key=made-up&a=1&subscription-key=&subscription-key=too",
    ]
    probe_names = [
        "Annual 2019 or 202003",
        "MONTHLY 2020M03",
        "MFN | PREF",
        "PREF",
        "__é mfn__",
        "x " * 90,
    ]
    return {
        "annual_totals": [
            make.make_annual_total(
                pick([None, 100.01, 101, 200, *_AMOUNTS]),
                pick([2015, 2022, 2023, 2023]),
                rng.randrange(2),
                hs6=make.product_code(rng.randrange(1, 10)),
                flow_code=pick(["X", "X", "M", "M", "RX"]),
                ok=rng.random() < 0.8,
                cmd_desc=pick([None, "", "Green TEA", "Ürn"]),
            )
            for _ in range(130)
        ],
        "mirror_cases": [
            make.make_case(
                case_id=rng.randrange(200),
                direction=_pick_usual_or_edge_case(
                    rng, ["EXPORT", "import"], [None, " EXPORT", "BOTH"]
                ),
                period=_pick_usual_or_edge_case(
                    rng, _PERIODS, [None, "0202301", " 202301"]
                ),
                partner_code=_pick_usual_or_edge_case(rng, _COUNTRIES, [None]),
                hs6=_pick_usual_or_edge_case(rng, _CODES, [None]),
                api_ok=_pick_usual_or_edge_case(rng, [True], [None, False]),
                vn_anchor_usd=pick([None, 100, 100.01, 100.011]),
                mirror_anchor_usd=pick([None, 0, 110, 100.001, 100.002]),
            )
            for _ in range(400)
        ],
        "probe_results": [
            make.make_probe(
                pick(probe_names),
                pick([None, "other", "trade", "trade", "tariff", "macro"]),
                pick(samples),
                ok=pick([None, " YES ", "y", "✅", "1", "no"]),
                row_count=pick([None, "0", "0.9", "-1.5", "1.0", "1e3", "nan"]),
                note=pick([*_LABELS, "a | b " * 60]),
                url=pick(urls),
            )
            for _ in range(400)
        ],
    }
