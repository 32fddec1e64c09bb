"""Fact builders: daily NAV, transactions, monthly SIP holdings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from fundlake.config import FEED_SOURCE, TXN_TYPES
from fundlake.functions.dates import date_key
from fundlake.functions.money import txn_hash
from fundlake.operators.cleaning import missing_field, typed_transactions
from fundlake.session import written

# Precedence when several inputs carry the same scheme-day: quotes, then the
# merged history, then the daily feed (latest file and line first).
QUOTE_RANK, HISTORY_RANK, FEED_RANK = 3, 2, 1
# Types of the prices and amounts of the facts.
PRICE, AMOUNT = "decimal(18,4)", "decimal(18,2)"
# A mark's place in a table of bits: the row and the bit in it.
MARK_WORD = "shiftrightunsigned(__mark, 42)"
MARK_BIT = "shiftleft(1L, cast(shiftrightunsigned(__mark, 36) & 63 as int))"
FACT_NAV_COLUMNS = ("scheme_code", "date_key", "nav", "open_price", "high_price", "low_price", "volume",
                    "source", "is_outlier")


def quote_input(clean_quotes: DataFrame) -> DataFrame:
    """Cleaned quotes in the layout of the NAV fact's input."""
    return clean_quotes.select(
        F.col("ticker").alias("scheme_code"), "date", "nav", "open", "high", "low", "volume", "source",
        "is_outlier", F.lit(QUOTE_RANK).alias("rank"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"))


def nav_fact_input(clean_quotes: DataFrame, clean_feed_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Union of the three NAV inputs in one layout with a precedence rank.

    ``clean_feed_rows`` is the unified feed layout plus ``file_name`` and
    ``line_no``.
    """
    null_d, null_l, null_s = (F.lit(None).cast(t) for t in ("double", "long", "string"))
    q = quote_input(clean_quotes)
    f = clean_feed_rows.select(
        F.col("ticker").alias("scheme_code"), "date", "nav", "open", "high", "low", "volume", "source",
        "is_outlier", F.lit(FEED_RANK).alias("rank"), "file_name", "line_no")
    h = history.select(
        "scheme_code", "date", "nav", null_d.alias("open"), null_d.alias("high"), null_d.alias("low"),
        null_l.alias("volume"), F.lit(FEED_SOURCE).alias("source"), F.lit(False).alias("is_outlier"),
        F.lit(HISTORY_RANK).alias("rank"), null_s.alias("file_name"), null_l.alias("line_no"))
    return q.unionByName(f).unionByName(h)


def nav_reject_reason(calendar: tuple[dt.date, dt.date], known_fund: Column) -> Column:
    """First failing rule of a NAV input row, or null when it loads."""
    start, end = calendar
    bad_nav = F.col("nav").isNull() | F.isnan("nav") | (F.col("nav") <= 0)
    out_cal = F.col("date").isNull() | (F.col("date") < F.lit(start)) | (F.col("date") > F.lit(end))
    return (F.when(bad_nav, F.lit("non_positive_nav"))
            .when(out_cal, F.lit("date_outside_calendar"))
            .when(~known_fund, F.lit("unknown_fund"))
            .when(F.col("nav").try_cast(PRICE).isNull(), F.lit("nav_out_of_range")))


def _with_fund_flag(df: DataFrame, dim_fund: DataFrame, col: str = "scheme_code") -> DataFrame:
    """Mark rows whose code is in the fund dimension (a left join to distinct codes).

    The fund dimension is bounded by the number of schemes on the market;
    adaptive execution broadcasts it when its measured size allows and
    falls back to a shuffle join (with skew splitting) otherwise.
    """
    codes = dim_fund.select(F.col("scheme_code").alias("__code"), F.lit(True).alias("__known")).distinct()
    return (df.join(codes, df[col] == codes["__code"], "left")
            .withColumn("__known", F.coalesce("__known", F.lit(False))).drop("__code"))


def judged_navs(nav_input: DataFrame, dim_fund: DataFrame, calendar) -> DataFrame:
    """``nav_input`` with the ``reason`` why a row doesn't load, or null."""
    flagged = _with_fund_flag(nav_input, dim_fund)
    return flagged.withColumn("reason", nav_reject_reason(calendar, F.col("__known")))


def fact_nav_rows(nav_input: DataFrame, dim_fund: DataFrame, calendar,
                  counts: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected): one fact row per scheme-day, and every rule-rejected row.

    ``source_rank`` of a loaded row is its input's precedence, ``price`` its NAV before rounding.  ``counts`` receives the numbers of input rows
    ``loaded`` and ``dropped`` when the loaded rows are written.
    """
    flagged = judged_navs(nav_input, dim_fund, calendar)
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        "scheme_code", "date", "nav", "source", "reason")
    if counts is not None:
        flagged = flagged.observe(counts, F.count_if(F.col("reason").isNull()).alias("loaded"),
                                  F.count_if(F.col("reason").isNotNull()).alias("dropped"))
    good = flagged.where(F.col("reason").isNull())
    best = (good.groupBy("scheme_code", "date")
            .agg(F.max(F.struct("rank", "file_name", "line_no", "nav", "open", "high", "low", "volume",
                                "source", "is_outlier")).alias("p")))
    loaded = best.select(
        "scheme_code", "date", date_key(F.col("date")).alias("date_key"),
        F.col("p.nav").cast(PRICE).alias("nav"), F.col("p.open").try_cast(PRICE).alias("open_price"),
        F.col("p.high").try_cast(PRICE).alias("high_price"), F.col("p.low").try_cast(PRICE).alias("low_price"),
        F.col("p.volume").alias("volume"), F.col("p.source").alias("source"),
        F.col("p.is_outlier").alias("is_outlier"), F.col("p.rank").alias("source_rank"),
        F.col("p.nav").alias("price"))
    return loaded, rejected


def load_audit(nav_input: DataFrame, rejected_navs: DataFrame, candidates: DataFrame, rejected_txns: DataFrame) -> DataFrame:
    """The number of input rows of both fact loads by outcome: loaded, superseded by a better row of the same day, or why not.

    ``nav_input`` and ``candidates`` are the rows that load or are superseded, the others those written to quarantine. Copies are
    counted by key first, so one repeated key is no burden.
    """
    def outcomes(table: str, good: DataFrame, keys: list[str], spare: str, rejected: DataFrame) -> DataFrame:
        copies = good.groupBy(*keys).count()
        kept = copies.agg(F.count("*").alias("loaded"), F.sum(F.col("count") - 1).alias(spare))
        kept = kept.select(F.inline(F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).alias("row_count")) for c in kept.columns])))
        counts = kept.unionByName(rejected.groupBy(F.col("reason").alias("outcome")).agg(F.count("*").alias("row_count")))
        return counts.groupBy(F.lit(table).alias("table_name"), "outcome").agg(F.sum("row_count").alias("row_count")).where("row_count > 0")

    return outcomes("fact_nav", nav_input, ["scheme_code", "date"], "superseded", rejected_navs).unionByName(
        outcomes("fact_transactions", candidates, ["transaction_hash"], "duplicate", rejected_txns))


def newest_by_precedence(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Stored and incoming NAV facts as one row per scheme-day.

    The input of higher precedence wins whenever it landed, so a feed price never replaces one of the merged
    history; between equals the incoming row wins.
    """
    if stored is None:
        return incoming
    both = stored.withColumn("__new", F.lit(0)).unionByName(incoming.withColumn("__new", F.lit(1)))
    rest = [c for c in incoming.columns if c not in ("scheme_code", "date_key", "source_rank")]
    best = both.groupBy("scheme_code", "date_key").agg(F.max(F.struct("source_rank", "__new", *rest)).alias("p"))
    return best.select(*[c if c in ("scheme_code", "date_key") else F.col(f"p.{c}").alias(c) for c in incoming.columns])


def transaction_candidates(raw: DataFrame, dim_fund: DataFrame, calendar) -> DataFrame:
    """Every landed transaction with its parsed fields, hash and first failing rule.

    Rules in order: missing field, non-positive amount, unknown type, date
    outside the calendar, unknown fund, an amount too large for its column.
    Duplicates are decided later.
    """
    start, end = calendar
    # A row id taken right at the scan: stable when a lost task is recomputed.
    typed = typed_transactions(raw).withColumn("__rid", F.monotonically_increasing_id())
    typed = _with_fund_flag(typed, dim_fund)
    d = F.to_date("transaction_date")
    reason = (F.when(missing_field(typed), F.lit("missing_field"))
              .when(F.col("amount") <= 0, F.lit("non_positive_amount"))
              .when(~F.col("transaction_type").isin(*TXN_TYPES), F.lit("unknown_type"))
              .when((d < F.lit(start)) | (d > F.lit(end)), F.lit("date_outside_calendar"))
              .when(~F.col("__known"), F.lit("unknown_fund"))
              .when(F.col("amount").try_cast(AMOUNT).isNull(), F.lit("amount_out_of_range")))
    h = txn_hash(F.col("investor_id"), F.col("scheme_code"), F.col("transaction_date"),
                 F.col("amount"), F.col("transaction_type"))
    return typed.select("*", reason.alias("reason"),
                        F.when(reason.isNull(), h).alias("transaction_hash")).drop("__known")


def fact_rows(valid: DataFrame, *keep: str) -> DataFrame:
    """Valid transactions in the columns and types of the fact, after the columns ``keep``."""
    return valid.select(
        *keep, "investor_id", "scheme_code", F.to_date("transaction_date").alias("transaction_date"), "transaction_type",
        F.col("amount").cast(AMOUNT).alias("amount"), F.col("units").try_cast(PRICE).alias("units"),
        F.col("nav_at_transaction").try_cast(PRICE).alias("nav_at_transaction"), F.col("batch_date").alias("first_batch_date"))


def with_hash(transactions: DataFrame) -> DataFrame:
    """``transactions`` with their content hash as first column.

    A hash takes more room than all other columns together and hardly compresses, so it is neither shuffled nor stored
    where it can be computed on reading, which only happens where it is used.
    """
    hashed = txn_hash(*[F.col(c) for c in ("investor_id", "scheme_code", "transaction_date", "amount", "transaction_type")])
    return transactions.select(hashed.alias("transaction_hash"), *[c for c in transactions.columns if c != "transaction_hash"])


def first_per_hash(valid: DataFrame) -> DataFrame:
    """One row per hash: the earliest batch wins (struct minimum, combined map-side)."""
    payload = F.struct("batch_date", "investor_id", "scheme_code", "transaction_date", "transaction_type",
                       "amount", "units", "nav_at_transaction")
    first = valid.groupBy("transaction_hash").agg(F.min(payload).alias("p")).select("transaction_hash", "p.*")
    return fact_rows(first, "transaction_hash")


def _marked(candidates: DataFrame) -> DataFrame:
    """The valid rows, with a number that is equal for rows of the same hash and hardly ever for others."""
    valid = candidates.where(F.col("reason").isNull())
    content = (F.concat_ws("|", "investor_id", "scheme_code"), F.to_date("transaction_date"), F.col("amount").try_cast(AMOUNT), F.col("transaction_type"))
    return valid if "__mark" in valid.columns else valid.withColumn("__mark", F.xxhash64(*content))


def shared_marks(marked: DataFrame) -> DataFrame:
    """Which values of ``__mark`` several rows share, as bits by the first 28 digits of the mark, written as a table.

    Few rows have copies. With these bits at hand in every task, all others are judged without a shuffle. However many marks
    repeat, the bits are at most 4 million rows, about 200 MB. More repeated marks only make more rows look like copies.
    """
    repeated = marked.groupBy("__mark").count().where("count > 1")
    return written(repeated.groupBy(F.expr(MARK_WORD).alias("__word")).agg(F.bit_or(F.expr(MARK_BIT)).alias("__bits")), "repeated-marks")


def by_copies(marked: DataFrame, shared: DataFrame, copies: bool) -> DataFrame:
    """The rows that may have ``copies``, all that do among them, or those that surely have none, by their :func:`shared_marks`."""
    found = marked.join(F.broadcast(shared), F.expr(f"{MARK_WORD} = __word"), "left")
    return found.where((F.expr(f"coalesce(__bits & {MARK_BIT}, 0L)") != 0) == copies).drop("__word", "__bits")


def repeated_marks(candidates: DataFrame) -> DataFrame:
    """The marks that several valid transactions share."""
    return shared_marks(_marked(candidates))


def typed_only(candidates: DataFrame) -> DataFrame:
    """The valid candidates without their landed texts and hashes; their marks are quicker computed again than stored."""
    return candidates.where(F.col("reason").isNull()).drop(*[c for c in candidates.columns if c.startswith("raw_")], "__rid", "transaction_hash")


def fact_transactions(candidates: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Transaction facts without their hash: one row per content hash, first landed row wins.

    ``repeated`` are the :func:`repeated_marks` of the candidates, if they are known already.
    """
    valid, repeated = _marked(candidates), repeated_marks(candidates) if repeated is None else repeated
    copies = first_per_hash(with_hash(by_copies(valid, repeated, True)))
    return fact_rows(by_copies(valid, repeated, False)).unionByName(copies.drop("transaction_hash"))


def quarantine_rows(rows: DataFrame, reason: Column) -> DataFrame:
    """Candidates as they landed, with the reason why they don't load."""
    return rows.select(
        F.col("raw_investor_id").alias("investor_id"), F.col("raw_scheme_code").alias("scheme_code"),
        F.col("raw_transaction_date").alias("transaction_date"), F.col("raw_amount").alias("amount"),
        F.col("raw_transaction_type").alias("transaction_type"), "batch_date", reason.alias("reason"))


def rejected_transactions(candidates: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Every landed row that does not load, with its first reason.

    Among valid rows sharing a hash, exactly one loads: the one with the
    smallest (batch_date, row id); every other is a duplicate.  The kept
    row per hash is a partial aggregate, and the join back on the hash is
    split by adaptive skew handling when one hash holds many copies.
    """
    repeated = repeated_marks(candidates) if repeated is None else repeated
    copies = with_hash(written(by_copies(_marked(candidates), repeated, True), "transaction-copies"))
    kept = copies.groupBy("transaction_hash").agg(
        F.min(F.struct("batch_date", "__rid")).alias("__kept"))
    dups = (copies.join(kept, "transaction_hash")
            .where(F.struct("batch_date", "__rid") != F.col("__kept")))
    return quarantine_rows(candidates.where(F.col("reason").isNotNull()), F.col("reason")).unionByName(
        quarantine_rows(dups, F.lit("duplicate")))


def fact_sip(facts: DataFrame) -> DataFrame:
    """Monthly SIP rows per investor and fund with running amounts and holdings.

    Holdings follow the load rules: lump sums are ignored, and redemptions
    count only in months that also have a SIP.  The zero floor applies to
    the output, not to the running total.  Each running window covers one
    investor-fund pair, whose size is bounded by its number of months.

    Most months of a pair hold one transaction, so adding them up before a
    shuffle saves nothing.  The rows are dealt by pair once, which serves the
    monthly sums, the running totals and later steps by pair alike.
    """
    is_sip = F.col("transaction_type") == "SIP"
    units0 = F.coalesce(F.col("units"), F.lit(0).cast("decimal(18,4)"))
    rows = facts.where(F.col("transaction_type").isin("SIP", "Redemption")).select(
        "investor_id", "scheme_code", F.trunc("transaction_date", "month").alias("month_start"),
        is_sip.alias("__sip"), F.when(is_sip, F.col("amount")).alias("__amount"), units0.alias("__held"))
    monthly = (rows.repartition("investor_id", "scheme_code").groupBy("investor_id", "scheme_code", "month_start")
               .agg(F.count_if("__sip").alias("__sips"), F.sum("__amount").alias("__amt"),
                    F.sum(F.when(F.col("__sip"), F.col("__held")).otherwise(F.lit(0))).alias("__units"),
                    F.sum(F.when(~F.col("__sip"), F.col("__held")).otherwise(F.lit(0))).alias("__red"))
               .where(F.col("__sips") > 0))
    run = (Window.partitionBy("investor_id", "scheme_code").orderBy("month_start")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = F.sum(F.col("__units") - F.col("__red")).over(run)
    return monthly.select(
        "investor_id", "scheme_code", "month_start",
        F.col("__amt").cast("decimal(18,2)").alias("monthly_sip_amount"),
        F.sum("__amt").over(run).cast("decimal(18,2)").alias("cumulative_invested"),
        F.col("__units").cast("decimal(18,4)").alias("units_purchased"),
        F.greatest(held, F.lit(0)).cast("decimal(18,4)").alias("current_units_held"))
