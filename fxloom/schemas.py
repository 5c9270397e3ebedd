"""Table names, column lists and declared schemas.

Every table is read with a declared schema so that a drifted file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# Quote currencies of the USD rate table, in column order (169 codes).
CURRENCY_CODES = """
AED AFN ALL AMD ANG AOA ARS AUD AWG AZN BAM BBD BDT BGN BHD BIF BMD BND BOB BRL BSD BTC BTN BWP
BYN BYR BZD CAD CDF CHF CLF CLP CNH CNY COP CRC CUC CUP CVE CZK DJF DKK DOP DZD EGP ERN ETB EUR
FJD FKP GBP GEL GGP GHS GIP GMD GNF GTQ GYD HKD HNL HRK HTG HUF IDR ILS IMP INR IQD IRR ISK JEP
JMD JOD JPY KES KGS KHR KMF KPW KRW KWD KYD KZT LAK LBP LKR LRD LSL LTL LVL LYD MAD MDL MGA MKD
MMK MNT MOP MRU MUR MVR MWK MXN MYR MZN NAD NGN NIO NOK NPR NZD OMR PAB PEN PGK PHP PKR PLN PYG
QAR RON RSD RUB RWF SAR SBD SCR SDG SEK SGD SHP SLE SLL SOS SRD STD SVC SYP SZL THB TJS TMT TND
TOP TRY TTD TWD TZS UAH UGX UYU UZS VES VND VUV WST XAF XAG XAU XCD XDR XOF XPF YER ZAR ZMK ZMW
ZWL
""".split()

# Rate column names of the wide table: 'usd' followed by the lower-case code.
PAIRS: list[str] = ["usd" + code.lower() for code in CURRENCY_CODES]

# The pair of the single-series reports.
REPORT_PAIR = "usdmxn"

# The extraction process whose requests the daily workflow serves.
FLAGSHIP_PROCESS = "Historical Exchange Data Reports for USD"

# Logical run time used when a job is given none, so reruns are reproducible
# (a scheduler passes the run's logical date instead).
DEFAULT_RUN_TS = datetime(2027, 1, 2, 6, 0, 0)

# Mark of an empty stored weekly table: everything counts as changed.
EMPTY_MARK = datetime(1990, 1, 1, 0, 0, 0)

TS = T.TimestampNTZType()

RATES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("date_val", T.DateType())]
    + [T.StructField(p, T.DoubleType()) for p in PAIRS]
    + [T.StructField("updated_at", TS)]
)

RATES_LONG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_val", T.DateType()),
        T.StructField("pair", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("updated_at", TS),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("additional_info", T.StringType()),
        T.StructField("ts_requested", TS),
        T.StructField("ts_completed", TS),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.IntegerType()),
        T.StructField("ts_requested", TS),
        T.StructField("ts_completed", TS),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_date", T.DateType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", TS),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", TS),
        T.StructField("content", T.StringType()),
    ]
)

RAW = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("last_modified", TS),
        T.StructField("data", T.StringType()),
    ]
)

# Source tables of the project and their schemas.
TABLES: dict[str, T.StructType] = {
    "fx_rates": RATES,
    "fx_requests": REQUESTS,
    "fx_extracted_dates": LEDGER,
    "fx_api_responses": RESPONSES,
    "fx_landed_files": LANDED_FILES,
    "fx_raw": RAW,
}

_WEEKLY_MEASURES = [
    f"{side}_{m}_val"
    for m in ("last", "max", "avg")
    for side in ("curr", "prev", "diff", "percentage_diff")
]

# Column order of the weekly comparison (without the optional leading 'pair').
WEEKLY_COLUMNS = (
    ["week_comparison_text", "prev_first_week_day", "curr_first_week_day"]
    + _WEEKLY_MEASURES
    + ["slope", "last_updated_run", "run_timestamp"]
)

# The twelve measures of the weekly comparison, rounded in the report.
WEEKLY_MEASURES = _WEEKLY_MEASURES

# Column order of the weekly report (audit columns dropped).
REPORT_COLUMNS = WEEKLY_COLUMNS[:-2]
