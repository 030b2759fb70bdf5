"""Uploaded donation files: header roles, typed rows, validation and replacement.

An upload is a file row (``upload_id``, ``org_id``, ``headers``,
``uploaded_at``) plus its text lines (``upload_id``, ``line_no``, ``fields``).
Roles are guessed once per file; lines are then typed by position with
built-in expressions. Joins from lines to per-file facts use a size-checked
broadcast of the per-file table, so one very large file never lands in a
single shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.parsing import blank_to_null, clean_amount, parse_date, whole_count
from givelens.operators.lookups import checked_broadcast

# Header keywords per role, matched as substrings of the trimmed, lower-cased
# header. Roles are assigned in this order.
ROLE_KEYWORDS = {
    "date": ["date", "time", "ds", "period", "week", "month", "day"],
    "amount": ["amount", "sales", "revenue", "donation", "value", "price", "total"],
    "donors": ["donor", "count", "num"],
    "category": ["category", "segment", "type", "campaign"],
}
# Positions taken when no header matches (1-based); donors and category have none.
ROLE_FALLBACK = {"date": 1, "amount": 2}

# Exact header aliases (trimmed, lower case) of the six canonical columns.
COLUMN_ALIASES = {
    "date": [
        "date", "order date", "transaction date", "donation date",
        "ds", "time", "timestamp", "period", "week", "month", "day",
        "order_date", "transaction_date", "donation_date",
    ],
    "amount": [
        "amount", "sales", "revenue", "donation", "donations",
        "value", "total", "sum", "price", "quantity", "qty",
        "sales amount", "total amount", "donation amount",
        "sales_amount", "total_amount", "donation_amount",
    ],
    "donors": [
        "donors", "donor count", "num donors", "number of donors",
        "donor_count", "num_donors",
    ],
    "campaign": [
        "campaign", "campaign name", "fund", "initiative",
        "campaign_name",
    ],
    "category": [
        "category", "segment", "type", "sub-category", "subcategory",
        "product category", "category name",
    ],
    "region": [
        "region", "state", "city", "location", "area", "zone",
        "country", "geography",
    ],
}

#: A role and the header that users chose for it; no header: such files have no column for it.
Choice = tuple[str, str | None]

MIN_KEPT_LINES = 10
FILE_TABLE_BROADCAST_ROWS = 200_000


def _untaken(i: Column, taken: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(i != t, F.lit(True)) for t in taken], F.lit(True))


def _leftmost(headers: Column, predicate, taken: list[Column]) -> Column:
    """Smallest 1-based position whose normalized header satisfies ``predicate``
    and is not among ``taken``; null if none."""
    low = F.transform(headers, lambda h: F.lower(F.trim(h)))
    positions = F.sequence(F.lit(1), F.greatest(F.size(headers), F.lit(1)))
    cand = F.filter(
        positions,
        lambda i: (i <= F.size(headers)) & predicate(F.element_at(low, i)) & _untaken(i, taken),
    )
    return F.array_min(cand)


def _contains_any(words: list[str]):
    pattern = "|".join(w.replace(".", r"\.") for w in words)
    return lambda h: h.rlike(pattern)


def _chosen(files: DataFrame, choices: Sequence[Choice]) -> tuple[DataFrame, list[Column]]:
    """``files`` with the position of the header chosen for each role, and those positions."""
    taken: list[Column] = []
    for role in ROLE_KEYWORDS:
        names = [F.lower(F.trim(F.lit(header))) for r, header in choices if r == role and header is not None]
        if names:
            files = files.withColumn(f"_{role}_chosen", _leftmost(F.col("headers"), lambda h, n=names: h.isin(*n), taken))
            taken.append(F.col(f"_{role}_chosen"))
    return files, taken


def role_positions(files: DataFrame, choices: Sequence[Choice] = ()) -> DataFrame:
    """Per file: 1-based position and matched flag of each role (null when absent).

    A choice holds in every file that has its header; the leftmost header wins if
    several do. The roles still open are then guessed from the other headers. With
    the choice of no header, donors or category stay absent instead.
    """
    closed = {role for role, header in choices if header is None}
    if wrong := {role for role, _ in choices} - set(ROLE_KEYWORDS) | closed & set(ROLE_FALLBACK):
        raise ValueError(f"no such choice for {', '.join(sorted(wrong))}")
    h = F.col("headers")
    out, taken = _chosen(files, choices)
    chosen = [c for c in out.columns if c not in files.columns]
    for role, words in ROLE_KEYWORDS.items():
        m = F.lit(None).cast("int") if role in closed else _leftmost(h, _contains_any(words), taken)
        if f"_{role}_chosen" in chosen:
            m = F.coalesce(F.col(f"_{role}_chosen"), m)
        pos = m
        if role in ROLE_FALLBACK:
            fb = F.lit(ROLE_FALLBACK[role])
            fallback = F.when((F.size(h) >= fb) & _untaken(fb, taken), fb)
            pos = F.coalesce(m, fallback)
        out = out.withColumn(f"{role}_pos", pos).withColumn(f"{role}_matched", m.isNotNull())
        taken.append(F.col(f"{role}_pos"))
    return out.drop(*chosen)


def header_map(files: DataFrame, choices: Sequence[Choice] = ()) -> DataFrame:
    """One row per file and role found: position, original header, matched."""
    r = role_positions(files, choices)
    roles = F.array(*[
        F.struct(
            F.lit(role).alias("role"),
            F.col(f"{role}_pos").cast("int").alias("position"),
            F.col(f"{role}_matched").alias("matched"),
        )
        for role in ROLE_KEYWORDS
    ])
    return (
        r.select("upload_id", "headers", F.inline(roles))
        .filter(F.col("position").isNotNull())
        .select("upload_id", "role", "position", F.element_at("headers", F.col("position")).alias("header"), "matched")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact line repeats (same upload_id and line_no) count once.

    Lines equal in (upload_id, line_no) are exact copies, so a distinct over
    whole rows removes them; it groups on all columns with no aggregate
    buffer, which Spark runs as a hash aggregate with a map-side partial step.
    """
    return lines.select("upload_id", "line_no", "fields").distinct()


def _cell(pos: str) -> Column:
    return F.when(F.col(pos).isNotNull(), F.try_element_at(F.col("fields"), F.col(pos)))


def typed_lines(files: DataFrame, lines: DataFrame, amount_mode: str = "signed", choices: Sequence[Choice] = ()) -> DataFrame:
    """Every distinct line typed by its file's roles: raw date and amount
    text, parsed date and amount, whole donor count and trimmed category."""
    roles = checked_broadcast(
        role_positions(files, choices).select(
            "upload_id", "org_id", "date_pos", "amount_pos", "donors_pos", "category_pos",
            "date_matched", "amount_matched",
        ),
        FILE_TABLE_BROADCAST_ROWS,
    )
    j = distinct_lines(lines).join(roles, "upload_id")
    date_text, amount_text = _cell("date_pos"), _cell("amount_pos")
    return j.select(
        "upload_id", "line_no", "org_id",
        date_text.alias("date_text"),
        parse_date(date_text).alias("date"),
        amount_text.alias("amount_text"),
        clean_amount(amount_text, amount_mode).alias("amount"),
        whole_count(_cell("donors_pos")).alias("donors"),
        blank_to_null(_cell("category_pos")).alias("category"),
    )


def is_kept(df: DataFrame | None = None) -> Column:
    return F.col("date").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") > 0)


def file_counts(files: DataFrame, typed: DataFrame, min_kept: int = MIN_KEPT_LINES) -> DataFrame:
    """Per file: lines, kept, dropped and whether the file is accepted."""
    per = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_kept()).alias("kept")
    )
    return (
        files.select("upload_id", "org_id")
        .join(per, "upload_id", "left")
        .select(
            "upload_id", "org_id",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        )
        .withColumn("dropped", F.col("lines") - F.col("kept"))
        .withColumn("accepted", F.col("kept") >= min_kept)
    )


def ingest(files: DataFrame, typed: DataFrame, min_kept: int = MIN_KEPT_LINES) -> DataFrame:
    """Kept lines of accepted files as typed donation rows."""
    accepted = checked_broadcast(
        file_counts(files, typed, min_kept).filter("accepted").select("upload_id"), FILE_TABLE_BROADCAST_ROWS
    )
    return typed.filter(is_kept()).join(accepted, "upload_id", "left_semi").select(
        "upload_id", "line_no", "org_id", "date", "amount", "donors", "category"
    )


def rejected_lines(files: DataFrame, typed: DataFrame, min_kept: int = MIN_KEPT_LINES) -> DataFrame:
    """Lines that are not loaded, each with a reason."""
    counts = checked_broadcast(file_counts(files, typed, min_kept).select("upload_id", "accepted"), FILE_TABLE_BROADCAST_ROWS)
    reason = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("amount") <= 0, "non_positive_amount")
        .when(~F.col("accepted"), "file_rejected")
    )
    return typed.join(counts, "upload_id").withColumn("reason", reason).filter(F.col("reason").isNotNull())


def validation_report(files: DataFrame, typed: DataFrame, min_rows: int = MIN_KEPT_LINES) -> DataFrame:
    """Six checks per file; a file is valid when none fails."""
    per = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("date").isNull()).alias("bad_dates"),
        F.count_if(
            F.col("amount_text").isNotNull() & (F.trim("amount_text") != "") & F.col("amount").isNull()
        ).alias("non_numeric"),
        F.count_if(F.col("amount") > 0).alias("positive"),
    )
    r = role_positions(files).select("upload_id", "date_matched", "amount_matched", "date_pos", "amount_pos")
    j = r.join(per, "upload_id", "left").fillna(0, ["lines", "bad_dates", "non_numeric", "positive"])
    def check(name: str, failed: Column, count: Column | None = None) -> Column:
        c = count.cast("bigint") if count is not None else F.lit(None).cast("bigint")
        return F.struct(F.lit(name).alias("check"), failed.alias("failed"), c.alias("count"))

    checks = F.array(
        check("date_missing", ~F.coalesce(F.col("date_matched"), F.lit(False))),
        check("amount_missing", ~F.coalesce(F.col("amount_matched"), F.lit(False))),
        check("bad_dates", F.col("bad_dates") > 0, F.col("bad_dates")),
        check("amount_not_numeric", F.col("non_numeric") > 0, F.col("non_numeric")),
        check("no_positive_amount", F.col("positive") == 0),
        check("too_few_rows", F.col("lines") < min_rows, F.col("lines")),
    )
    return j.select("upload_id", F.inline(checks))


def preview(rows: DataFrame, k: int = 50) -> DataFrame:
    """First ``k`` loaded rows of each upload by date, then line number.

    ``row_number() <= k`` lets Spark keep only the top rows per file on the
    map side before the shuffle.
    """
    w = Window.partitionBy("upload_id").orderBy("date", "line_no")
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("upload_id", "rank", "line_no", "date", "amount", "donors", "category")
    )


#: Columns of the table of current uploads.
CURRENT_COLUMNS = ["org_id", "upload_id", "line_no", "date", "amount", "donors", "category"]


def current_uploads(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per organization, its accepted upload with the latest ``uploaded_at``
    (larger ``upload_id`` on ties)."""
    accepted = rows.select("upload_id").distinct()
    return (
        files.join(accepted, "upload_id", "left_semi")
        .groupBy("org_id")
        .agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"))
    )


def alias_mapping(files: DataFrame) -> DataFrame:
    """Per file: the 1-based position of each canonical column found by exact
    alias. A header already equal to the canonical name wins; otherwise the
    leftmost header whose trimmed lower-case text is an alias. Each header is
    used at most once."""
    h = F.col("headers")
    out = files
    taken: list[Column] = []
    for name, aliases in COLUMN_ALIASES.items():
        exact = F.array_position(h, F.lit(name)).cast("int")
        exact = F.when(exact > 0, exact)
        alias = _leftmost(h, lambda x, a=aliases: x.isin(*a), taken)
        out = out.withColumn(f"{name}_pos", F.coalesce(exact, alias))
        taken.append(F.col(f"{name}_pos"))
    return out


def normalize_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines renamed to the six canonical columns by exact aliases, with dates
    and amounts parsed; absent columns are null."""
    m = checked_broadcast(
        alias_mapping(files).select("upload_id", *[f"{n}_pos" for n in COLUMN_ALIASES]), FILE_TABLE_BROADCAST_ROWS
    )
    j = distinct_lines(lines).join(m, "upload_id")
    return j.select(
        "upload_id", "line_no",
        parse_date(_cell("date_pos")).alias("date"),
        clean_amount(_cell("amount_pos")).alias("amount"),
        whole_count(_cell("donors_pos")).alias("donors"),
        blank_to_null(_cell("campaign_pos")).alias("campaign"),
        blank_to_null(_cell("category_pos")).alias("category"),
        blank_to_null(_cell("region_pos")).alias("region"),
    )
