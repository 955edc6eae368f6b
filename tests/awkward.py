"""Build a copy of the sample feeds with edge-case rows added. All values here are synthetic.

Each edge-case value is injected into a few copies of existing rows, so it exercises real keys,
joins and aggregations.
"""

import gzip
import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import LATENCY_HEADER, make_element_listing, make_zip
from towerline.plans.sessions import START_RANGE_MS

COPIES_PER_VALUE = 3

EDGE_CASE_DOUBLES = [math.nan, math.inf, -math.inf, -1.0, 0.0, 0.5]
EDGE_CASE_LABELS = ["", " ", "nan", " nan ", " Ñandú\t", 'a;"b"\nc', "unknow"]
NUMERIC_STRINGS = [
    "NIL",
    "",
    " 12 ",
    "1e3",
    "1f",
    "0x10",
    "NaN",
    "inf",
    "1e999",
    ".5",
    "5.",
    "+3",
    "٣",
]
MINUTE_TIMESTAMPS = [
    "2025-04-05 24:00",
    "2025-02-30 10:00",
    "2025-4-05 10:00",
    " 2025-04-05 10:00",
    "2025-04-05T10:00",
    "0000-01-01 00:00",
    "2025-04-05 23:30",
    "2025-09-07 00:30",
    "2025-10-05 02:15",
    "2024-12-31 23:59",
    "1969-12-31 23:58",
    "1582-10-10 12:00",
    "0001-01-01 05:00",
    "9999-12-31 20:59",
]
SECOND_TIMESTAMPS = [
    *(f"{timestamp}:07" for timestamp in MINUTE_TIMESTAMPS),
    "2025-04-05 10:00:60",
    "2025-04-05 10:00",
]
ALIASES = [
    *EDGE_CASE_LABELS,
    "BBOLT_1 a description that is long",
    "leads to bbolt_2 and is long enough",
    " #ISP padded, so not monitored at all",
    "#TV exactly twenty c",
    "#TV exactly twenty-1!",
    "first line\nthen Link_abc_1 and more",
]
COUNTER_FILES = [
    "HOST9_pmresult_1526726664_15_202502301000_202502301015.csv.gz",
    "HOST9_pmresult_1526726664_30_202504051000_202504051030.csv.gz",
    "HOST9_pmresult_01526726664_60_202504051000_202504051100.csv.gz",
    "HOST9_pmresult_1526726705_60_202412312300_202501010000.csv.gz",
    "HOST9_pmresult_1526726664_15_202504051000_202504051015.csv.gz\n",
    "xHOST9_pmresult_1526726664_15_202504051000_202504051015.csv.gz",
]
OBJECT_NAMES = [
    "",
    "Cell Name=13_101_4G_L700-1, eNodeB ID=99999999999999999999",
    "Cell Name=13_101_4G_L700-1,\neNodeB ID=1",
    "first line\nCell Name=13_101_4G_L700-2,\r eNodeB ID=1",
    "Cell Name=13_101_4G_A-1, eNodeB ID=2, Label=13_101_3G_B-1, gNodeB Function Name=13_101_5G",
    "Cell Name=13S_101_5G_N78-1, eNodeB  ID=3",
    "x" * 20_000 + " Cell Name=MOV1_22_4G_B7-2, eNodeB ID=6",
]
PATHS = [
    "",
    "MRBTS-1",
    "/MRBTS-1//LNCEL-2/",
    "NET-1/MRBTS-1/LNCEL-2/LNCEL",
    "NET-1/MRBTS/LNCEL-2/MRBTS-3-4",
    "NET-1/RNC-/WCEL--5",
    "NET-1/BSC-1/RNC-2/WCEL-3/site-4/SITE-5/-6/a.b c-7",
]
CELL = {
    "nr_cell_label": "13_101_5G_N78-1",
    "median_average_rsrp": -90.5,
    "duration_ms": 50_000_000,
}

EDGE_CASE_VALUES = {
    "counter_dictionary": {
        "table_id": ["15.5", " 1"],
        "counter_id": ["x1"],
        "counter_name": [""],
    },
    "counter_rows": {
        "file_name": COUNTER_FILES,
        "landed_at": [datetime(2025, 4, 1, 0, 0, 0, 500_000), datetime(2025, 5, 1)],
        "result_time": [
            *MINUTE_TIMESTAMPS,
            "2025-04-05 22:00:00",
            "2025-04-05 22:00\n",
        ],
        "object_name": OBJECT_NAMES,
        "readings": [
            [],
            [None],
            *(
                [{"counter_id": "1526728261", "reading": text}]
                for text in [*NUMERIC_STRINGS, None]
            ),
            [
                {"counter_id": "1526727379", "reading": text}
                for text in ("7", "-2", "7.0")
            ],
        ],
    },
    "network_objects": {
        "co_gid": [-1, 2**63 - 1],
        "snapshot_date": [date(2025, 4, 9)],
        "db_instance": [0, 3],
        "co_dn": PATHS,
        "co_name": [
            *EDGE_CASE_LABELS,
            "730_001",
            "13P1010",
            "13\n_101",
            "RM12_345-1",
            "ABC123",
            "1234",
        ],
    },
    "db_counters": {
        "source_table": ["odd/name=1", ""],
        "db_instance": [3],
        "period_start_time": SECOND_TIMESTAMPS,
        "nrcel_gid": [5],
        "lncel_id": [],
        "wcel_id": [],
        "received_hs_macd_bits": EDGE_CASE_DOUBLES,
        "hsdpa_buff_with_data_per_tti": EDGE_CASE_DOUBLES,
        "ip_tput_vol_dl_qci_9": EDGE_CASE_DOUBLES,
        "rrc_connected_ue_max": EDGE_CASE_DOUBLES,
    },
    "cell_kpi_history": {
        "feed": ["other"],
        "file_date": [date(2025, 3, 1)],
        "site": EDGE_CASE_LABELS,
        "cell": EDGE_CASE_LABELS,
        "tech": ["", "4g", "lte"],
        "enodeid": [0],
        "period_start_time": [datetime(2025, 3, 24, 9, 7, 3), datetime(2025, 2, 1)],
        "vol": EDGE_CASE_DOUBLES,
        "thrput": EDGE_CASE_DOUBLES,
        "ccusers": EDGE_CASE_DOUBLES,
        "user_thrput": EDGE_CASE_DOUBLES,
    },
    "link_traffic": {
        "devif": [-7, 2**63 - 1],
        "file_date": [date(2024, 12, 31), date(2025, 1, 1)],
        "sample_time": SECOND_TIMESTAMPS,
        "input_bps": [*EDGE_CASE_DOUBLES, 2.0**63],
        "output_bps": EDGE_CASE_DOUBLES,
        "devname": ["nan", "NaN"],
        "ifname": ["nan"],
        "ifalias": ALIASES,
        "ifspeed": [0, -5],
        "ifadmin": [2],
        "ifoper": [0, 2],
    },
    "link_catalog": {
        "file_name": ["old/network_headers_v010.csv", "network_headers_v.csv"],
        **dict.fromkeys(
            ["empresa", "instancia_1", "localidad_a", "localidad_b"], EDGE_CASE_LABELS
        ),
        **dict.fromkeys(
            ["extremo_a", "extremo_b", "pta_b", "descripcion"], EDGE_CASE_LABELS
        ),
        "instancia_0": [" troncal "],
        "pta_a": ["' Te 0/1'", "\tGi\t1", ""],
        "capacidad": EDGE_CASE_DOUBLES,
        "devif": [-7],
    },
    "interface_snapshots": {
        "devif": [-7],
        "snapshot_date": [date(2025, 3, 20)],
        "operador": [""],
        "devname": ["", ".example", "A.b.c"],
        "ifname": ["Gi0/1.5", "Gi0/1.5\n", "Gi0/1.", ""],
        "ifalias": ALIASES,
        "ifadmin": [2],
        "ifoper": [2],
    },
    "latency_rows": {
        "date_text": [
            "2025-03-21 DST DST",
            "2025-03-21 ",
            *(timestamp[:-6] for timestamp in MINUTE_TIMESTAMPS),
        ],
        "time_text": ["24:00", "9:00", "23:59", "00:07", "10 DST:00"],
        "enodeb_name": EDGE_CASE_LABELS,
        "sender_index": [*NUMERIC_STRINGS, "-128.9", "127.9", "128"],
        "mean_rtt": [*NUMERIC_STRINGS, "-0.9", "2147483647.9", "2147483648"],
        "rx_packets": ["-2147483648"],
        "tx_packets": ["2147483647", "0"],
    },
    "session_records": {
        "segment_start_time": [
            -1,
            0,
            *START_RANGE_MS,
            START_RANGE_MS[1] + 1,
            -(2**63),
            2**63 - 1,
        ],
        "segment_end_time": [0, -(2**63), 2**63 - 1],
        "imsi": ["", " 1", "1x", "٣"],
        "lte_start_cell_name": ["1", "12", " 12"],
        "minutes_of_use": EDGE_CASE_DOUBLES,
        "longitude": [*EDGE_CASE_DOUBLES, 180.0, 180.5, 1e300],
        "latitude": [*EDGE_CASE_DOUBLES, -90.0],
        "nr_cells": [
            [],
            [None],
            [None, CELL],
            [CELL, CELL | {"duration_ms": 50_000_001}],
            [
                CELL
                | {
                    "nr_cell_label": "",
                    "median_average_rsrp": math.nan,
                    "duration_ms": -5,
                }
            ],
        ],
        "nr_erab": [[], [None], [{"nr_average_downlink_throughput": math.inf}]],
    },
}
NON_NULL_COLUMNS = (
    "file_name file_date landed_at db_instance snapshot_date source_table feed".split()
)

_COUNTER_HEADER = "Result Time,Object Name,1526728261"
_COUNTER_LINE = '2025-04-07 10:00,"Cell Name=13_101_4G_A-1, eNodeB ID=1",'
_LATENCY_LINE = "2025-04-07 DST,10:00,13_101_X,1,9,3,5.5,90,100"
EDGE_CASE_FILES = {
    "HOST{}_pmresult_1526726664_15_202504071000_202504071015.csv.gz": [
        b"",
        b"not gzip",
        gzip.compress(f"{_COUNTER_HEADER}\n".encode()),
        gzip.compress(f"{_COUNTER_HEADER}\n{_COUNTER_LINE}5\n".encode())[:-3],
        gzip.compress(f"{_COUNTER_HEADER}\n{_COUNTER_LINE}\xff".encode("latin-1")),
        gzip.compress(f"Result Time,Object Name\n{_COUNTER_LINE}".encode()),
        gzip.compress(b"Object Name,1526728261\nx,5"),
        gzip.compress(
            f'{_COUNTER_HEADER}\r\n\r\n,"a ""b""\nc", 7 \r\nshort\r\n'.encode()
        )
        + gzip.compress(f"{_COUNTER_LINE}9e9,surplus".encode()),
    ],
    "twamp_v01_{}_20250408050000DST.zip": [
        b"",
        make_zip(),
        make_zip("a", "b"),
        make_zip("\n\n\n"),
        make_zip(
            f"\n\n\n\n\n{LATENCY_HEADER}\n{_LATENCY_LINE}\n{_LATENCY_LINE}\nTotal"
        ),
        make_zip(f'"unclosed\n\n\n\n\n{LATENCY_HEADER}\n{_LATENCY_LINE}'),
        make_zip(f"\n\n\n\n{LATENCY_HEADER}\n{_LATENCY_LINE}\n{_LATENCY_LINE}"),
    ],
    "elements_{}_20250407.txt": [
        b"",
        make_element_listing("a;b;c;d;e;f") + b"\xff",
        make_element_listing(
            "a;b;c;d;e;f", "a;b;c;d;e;f", "a;b;c;d;e;g", ";;;;;", '" A;B ;c;d;e;f"\r'
        ),
        make_element_listing("a;b;c;d;e;f").replace(b"Puerta", b"Equipo"),
        make_element_listing("a;b;c;d;e;f").replace(b"\n", b"", 1),
    ],
}


def _make_edge_case_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    if table_name == "landed_files":
        return [
            {
                "file_name": pattern.format(n),
                "landed_at": datetime(2025, 4, 8),
                "file_bytes": data,
            }
            for pattern, contents in EDGE_CASE_FILES.items()
            for n, data in enumerate(contents, start=900)
        ]
    edge_rows = rng.choices(rows, k=len(rows) // 20)
    for column, values in EDGE_CASE_VALUES[table_name].items():
        for value in values if column in NON_NULL_COLUMNS else [*values, None]:
            edge_rows += [
                row | {column: value} for row in rng.sample(rows, COPIES_PER_VALUE)
            ]
    if table_name == "session_records":
        # Give these rows earlier offsets than the originals so keep-first deduplication picks them.
        edge_rows = [row | {"msg_offset": -n} for n, row in enumerate(edge_rows)]
    return edge_rows


def write_edge_case_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for table_name in [*EDGE_CASE_VALUES, "landed_files"]:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        edge_table = pa.Table.from_pylist(
            _make_edge_case_rows(table_name, table.to_pylist(), rng), table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_table, table]), target_dir / f"{table_name}.parquet"
        )
