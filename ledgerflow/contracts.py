"""Declared shape of every table the warehouse holds.

A contract lists a table's columns in declared order with their Spark type,
whether a value is required, the key, and the maximum width of text columns.
Loaders validate incoming rows against it, quality checks compare stored
tables with it, and writers use it to order and type their output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)

# Lineage columns carried by every typed detail table: extract file, line in
# that file (header is line 1) and the time the file was loaded.
LINEAGE = ("src_file", "src_line", "loaded_at")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None
    default_zero: bool = False


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null(self) -> list[str]:
        """Columns that must hold a value: declared required ones and the key."""
        return [c.name for c in self.columns if c.required or c.name in self.key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


def _c(name, dtype, required=False, width=None, default_zero=False):
    return Column(name, dtype, required, width, default_zero)


D, L, S, F, I = T.DateType(), T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()

FT_BALANCE_F = TableContract(
    "ft_balance_f",
    (_c("on_date", D), _c("account_rk", L), _c("currency_rk", L), _c("balance_out", F)),
    key=("on_date", "account_rk"),
)

# Postings have a generated id and no natural key; loaders assign the id.
FT_POSTING_F = TableContract(
    "ft_posting_f",
    (
        _c("oper_date", D, True),
        _c("credit_account_rk", L, True),
        _c("debet_account_rk", L, True),
        _c("credit_amount", F),
        _c("debet_amount", F),
    ),
)

MD_ACCOUNT_D = TableContract(
    "md_account_d",
    (
        _c("data_actual_date", D),
        _c("data_actual_end_date", D, True),
        _c("account_rk", L),
        _c("account_number", S, True, 20),
        _c("char_type", S, True, 1),
        _c("currency_rk", L, True),
        _c("currency_code", S, True, 3),
    ),
    key=("data_actual_date", "account_rk"),
)

MD_CURRENCY_D = TableContract(
    "md_currency_d",
    (
        _c("currency_rk", L),
        _c("data_actual_date", D),
        _c("data_actual_end_date", D),
        _c("currency_code", S, width=3),
        _c("code_iso_char", S, width=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

MD_EXCHANGE_RATE_D = TableContract(
    "md_exchange_rate_d",
    (
        _c("data_actual_date", D),
        _c("data_actual_end_date", D),
        _c("currency_rk", L),
        _c("reduced_cource", F),
        _c("code_iso_num", S, width=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

MD_LEDGER_ACCOUNT_S = TableContract(
    "md_ledger_account_s",
    (
        _c("chapter", S, width=1),
        _c("chapter_name", S, width=16),
        _c("section_number", I),
        _c("section_name", S, width=22),
        _c("subsection_name", S, width=21),
        _c("ledger1_account", I),
        _c("ledger1_account_name", S, width=47),
        _c("ledger_account", I),
        _c("ledger_account_name", S, width=153),
        _c("characteristic", S, width=1),
        _c("is_resident", I),
        _c("is_reserve", I),
        _c("is_reserved", I),
        _c("is_loan", I),
        _c("is_reserved_assets", I),
        _c("is_overdue", I),
        _c("is_interest", I),
        _c("pair_account", S, width=5),
        _c("start_date", D),
        _c("end_date", D),
        _c("is_rub_only", I),
        _c("min_term", S, width=1),
        _c("min_term_measure", S, width=1),
        _c("max_term", S, width=1),
        _c("max_term_measure", S, width=1),
        _c("ledger_acc_full_name_translit", S, width=1),
        _c("is_revaluation", S, width=1),
        _c("is_correct", S, width=1),
    ),
    key=("ledger_account", "start_date"),
)

F101_MEASURES = (
    "balance_in_rub", "balance_in_val", "balance_in_total",
    "turn_deb_rub", "turn_deb_val", "turn_deb_total",
    "turn_cre_rub", "turn_cre_val", "turn_cre_total",
    "balance_out_rub", "balance_out_val", "balance_out_total",
)

DM_F101_ROUND_F = TableContract(
    "dm_f101_round_f",
    (
        _c("from_date", D),
        _c("to_date", D),
        _c("chapter", S, True, 1),
        _c("ledger_account", S, width=5),
        _c("characteristic", S, True, 1),
    )
    + tuple(_c(m, MONEY, default_zero=True) for m in F101_MEASURES),
    key=("from_date", "to_date", "ledger_account"),
)

DM_ACCOUNT_TURNOVER_F = TableContract(
    "dm_account_turnover_f",
    (
        _c("on_date", D),
        _c("account_rk", L),
        _c("credit_amount", MONEY),
        _c("credit_amount_rub", MONEY),
        _c("debet_amount", MONEY),
        _c("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
)

DM_ACCOUNT_BALANCE_F = TableContract(
    "dm_account_balance_f",
    (_c("on_date", D), _c("account_rk", L), _c("balance_out", MONEY), _c("balance_out_rub", MONEY)),
    key=("on_date", "account_rk"),
)

# The six detail tables a landing file may be loaded into.
DETAIL_TABLES = {
    c.name: c
    for c in (MD_ACCOUNT_D, FT_BALANCE_F, FT_POSTING_F, MD_CURRENCY_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S)
}

# Tables a landing file can be routed to: the detail tables plus the report.
ROUTABLE_TABLES = {**DETAIL_TABLES, DM_F101_ROUND_F.name: DM_F101_ROUND_F}

# Keyed detail tables, whose loads are upserts; postings are appended.
KEYED_TABLES = {n: c for n, c in DETAIL_TABLES.items() if c.key}
