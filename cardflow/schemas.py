"""Declared schemas of the stored and incoming tables.

Columns keep the stored upper-case names. Reading with a declared schema matters: a
folder that mixes numbered and unnumbered transaction files would otherwise lose the
``TRANSACTION_ID`` column, depending on which file Spark samples.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("CUSTOMER_ID", L),
    ("x_customer_id", D),
    ("y_customer_id", D),
    ("mean_amount", D),
    ("std_amount", D),
    ("mean_nb_tx_per_day", D),
)

LINKED_CUSTOMERS = T.StructType(
    CUSTOMERS.fields
    + [
        T.StructField("available_terminals", T.ArrayType(L, True), True),
        T.StructField("nb_terminals", L, True),
    ]
)

TERMINALS = _struct(("TERMINAL_ID", L), ("x_terminal_id", D), ("y_terminal_id", D))

# Transaction columns shared by raw, labelled and numbered forms.
RAW_TX_COLUMNS = [
    "TX_DATETIME",
    "CUSTOMER_ID",
    "TERMINAL_ID",
    "TX_AMOUNT",
    "TX_TIME_SECONDS",
    "TX_TIME_DAYS",
]

RAW_TRANSACTIONS = _struct(
    ("TX_DATETIME", TS),
    ("CUSTOMER_ID", L),
    ("TERMINAL_ID", L),
    ("TX_AMOUNT", D),
    ("TX_TIME_SECONDS", L),
    ("TX_TIME_DAYS", L),
)

# The nine stored transaction columns, in stored order.
TRANSACTIONS = _struct(
    ("TRANSACTION_ID", L),
    ("TX_DATETIME", TS),
    ("CUSTOMER_ID", L),
    ("TERMINAL_ID", L),
    ("TX_AMOUNT", D),
    ("TX_TIME_SECONDS", L),
    ("TX_TIME_DAYS", L),
    ("TX_FRAUD", L),
    ("TX_FRAUD_SCENARIO", L),
)
TX_COLUMNS = [f.name for f in TRANSACTIONS.fields]

INCOMING = T.StructType(RAW_TRANSACTIONS.fields + [T.StructField("ingested_at", TS, True)])

WATCHLIST = _struct(
    ("watch_id", L),
    ("entity_type", T.StringType()),
    ("CUSTOMER_ID", L),
    ("TERMINAL_ID", L),
    ("start_date", T.DateType()),
    ("reported_at", TS),
)

TEXT_LINES = _struct(("line_id", L), ("value", T.StringType()))

LOAD_RUNS = _struct(
    ("run_id", L),
    ("job", T.StringType()),
    ("logical_date", T.DateType()),
    ("nb_days", L),
    ("radius", L),
    ("attempt", L),
    ("state", T.StringType()),
    ("started_at", TS),
    ("ended_at", TS),
)

DOCUMENTS = _struct(("doc_id", L), ("text", T.StringType()))

# Table name -> declared schema, for the dataset folder readers.
TABLES = {
    "customer_profiles": CUSTOMERS,
    "terminal_profiles": TERMINALS,
    "tx_history": TRANSACTIONS,
    "tx_batch": INCOMING,
    "watchlist": WATCHLIST,
    "memo_lines": TEXT_LINES,
    "load_runs": LOAD_RUNS,
    "documents": DOCUMENTS,
}

# Transactions as stored in a dataset folder: partitioned by the date the batch began.
STORED_TRANSACTIONS = T.StructType(TRANSACTIONS.fields + [T.StructField("batch_start", T.DateType(), True)])
