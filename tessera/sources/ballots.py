"""Roll-call ballots: headerless vote rows -> validated, numbered ballots.

A ballot row is a party label followed by one vote per roll call.  Rows
with the same (file_name, line_no) are copies of one ballot.  Party and
votes are trimmed and lower-cased; a ballot is valid when the party is one
of the two classes and every vote is 'y', 'n' or '?' ('?' is an ordinary
value meaning unknown, not a null).  Valid ballots are numbered 1..n in
file order (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.knn import BITS_PER_VOTE
from tessera.operators.positions import ordered_position, running_total
from tessera.session import cut_lineage
from tessera.sources.text_files import read_records

# The sixteen roll-call columns in issue order, as in the vote_issues table.
VOTE_COLUMNS = (
    "hi", "wpcs", "aotbr", "pff", "esa", "rgis", "astb", "atnc",
    "mxm", "imm", "scc", "es", "srts", "crm", "dfe", "eaasa",
)
# The class labels, in sort order; the first wins a tied vote.
PARTIES = ("democrat", "republican")
POSITIVE_PARTY = "republican"
VOTE_VALUES = ("y", "n", "?")
# The vote behind each pair of bits of a vote code, from 0b00 to 0b10.
CODED_VALUES = ("?", "n", "y")
WHITE_SPACE = " \t\n\x0b\f\r"
# Share of valid ballots, in file order, that trains the holdout models.
HOLDOUT_TRAIN_NUMERATOR = 335
HOLDOUT_TRAIN_DENOMINATOR = 435


def read_ballots(spark: SparkSession, path: str) -> DataFrame:
    """Read a ballots parquet table (file_name, line_no, party, 16 votes)."""
    return spark.read.parquet(path)


def read_vote_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of headerless vote files with their positions and comma-separated fields.

    Returns row_id (1-based, over all files in code point order of their names), file_name,
    line_no (1-based, in the file), line, and fields as they are written: case and spaces
    stay, an empty field is ''.
    """
    records = read_records(spark, path, "\n").withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    files = records.groupBy("file_name", "file_path").agg(F.count("*").alias("_lines"))
    first = running_total(files, ["file_name", "file_path"], "_lines", "_before").select("file_path", "_before")
    return records.join(first, "file_path").select(
        (F.col("_before") + F.col("number") + 1).alias("row_id"),
        "file_name",
        (F.col("number") + 1).alias("line_no"),
        F.col("record").alias("line"),
        F.split("record", ",", -1).alias("fields"),
    )


def load_vote_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless vote files as ballots, and the lines that cannot be ballots.

    Ballots have row_id, file_name, line_no and the 17 fields.  Lines with another number
    of fields are returned apart, with row_id, file_name, line_no, n_fields and line; they
    keep their place, so the ballots' positions have gaps there.
    """
    columns = ("party", *VOTE_COLUMNS)
    lines = cut_lineage(read_vote_lines(spark, path))
    fits = F.size("fields") == len(columns)
    loaded = lines.where(fits).select("row_id", "file_name", "line_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])
    return loaded, lines.where(~fits).select("row_id", "file_name", "line_no", F.size("fields").alias("n_fields"), "line")


def vote_columns(spark: SparkSession, vote_issues_path: str | None) -> tuple[str, ...]:
    """Vote column names in issue order, from vote_issues when it is given.

    vote_issues is a fixed sixteen-row dimension table, so reading it to the
    driver is bounded.
    """
    if not vote_issues_path:
        return VOTE_COLUMNS
    rows = spark.read.parquet(vote_issues_path).select("issue_no", "code").orderBy("issue_no").collect()
    return tuple(r["code"] for r in rows)


def normalise(c: Column) -> Column:
    """Trim white space at both ends and lower-case."""
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def unique_ballots(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); copies of a ballot are identical."""
    return raw.dropDuplicates(["file_name", "line_no"])


def normalised_ballots(raw: DataFrame, votes: tuple[str, ...] = VOTE_COLUMNS) -> DataFrame:
    """Deduplicated ballots with normalised party and votes and validity flags.

    ``first_bad_issue`` is the 1-based issue number of the first vote that
    is null or not one of 'y', 'n', '?' after normalising; NULL when all
    votes are good.
    """
    deduped = unique_ballots(raw)
    step = deduped.select(
        "file_name",
        "line_no",
        F.col("party").alias("raw_party"),
        normalise(F.col("party")).alias("party"),
        F.array(*[normalise(F.col(c)) for c in votes]).alias("_votes"),
    )
    good = F.transform("_votes", lambda v: F.coalesce(v.isin(*VOTE_VALUES), F.lit(False)))
    first_bad = F.array_position(good, False).cast("int")
    return step.select(
        "file_name",
        "line_no",
        "raw_party",
        "party",
        *[F.col("_votes")[i].alias(c) for i, c in enumerate(votes)],
        F.coalesce(F.col("party").isin(*PARTIES), F.lit(False)).alias("party_ok"),
        F.when(first_bad > 0, first_bad).alias("first_bad_issue"),
    )


def coded_ballots(raw: DataFrame, votes: tuple[str, ...] = VOTE_COLUMNS) -> DataFrame:
    """Valid ballots as row_id, file_name, line_no, party and ``code``, the vote code of :mod:`~tessera.operators.knn`.

    All votes of a ballot are checked together as one text and become one number before
    copies are looked for, so little is moved and sorted.  ``row_id`` is the 1-based
    position in (file_name, line_no) order.
    """
    text = F.concat(*[F.concat(F.col(c), F.lit(",")) for c in votes])  # null if any vote is
    digits = F.translate(text, "?nNyY," + WHITE_SPACE, "01122")  # the rest goes
    code = F.when(text.rlike(r"\A(\s*[yYnN?]\s*,){%d}\z" % len(votes)), F.conv(digits, 1 << BITS_PER_VOTE, 10).cast("bigint"))
    party = F.array_position(F.array(*map(F.lit, PARTIES)), normalise(F.col("party")))
    known = unique_ballots(raw.select("file_name", "line_no", party.alias("party"), code.alias("code"))).where("party > 0 and code is not null")
    numbered = ordered_position(known, ["file_name", "line_no"], name="pos0")
    label = F.element_at(F.array(*map(F.lit, PARTIES)), F.col("party").cast("int"))
    return numbered.select((F.col("pos0") + 1).alias("row_id"), "file_name", "line_no", label.alias("party"), "code")


def decoded_ballots(coded: DataFrame, votes: tuple[str, ...] = VOTE_COLUMNS) -> DataFrame:
    """:func:`coded_ballots` with one column for each vote in place of ``code``."""
    values = F.array(*map(F.lit, CODED_VALUES))
    bits = lambda i: F.shiftright("code", BITS_PER_VOTE * (len(votes) - 1 - i)).bitwiseAND(F.lit(3).cast("bigint"))
    cells = [F.element_at(values, (bits(i) + 1).cast("int")).alias(c) for i, c in enumerate(votes)]
    return coded.select("row_id", "file_name", "line_no", "party", *cells)


def valid_ballots(raw: DataFrame, votes: tuple[str, ...] = VOTE_COLUMNS) -> DataFrame:
    """Valid ballots with ``row_id`` = 1-based position in (file_name, line_no) order."""
    return decoded_ballots(coded_ballots(raw, votes), votes)


def quarantined_ballots(raw: DataFrame, votes: tuple[str, ...] = VOTE_COLUMNS) -> DataFrame:
    """Ballots failing validation, with the reason and the first bad issue."""
    norm = normalised_ballots(raw, votes)
    bad = norm.where(~F.col("party_ok") | F.col("first_bad_issue").isNotNull())
    return bad.select(
        "file_name",
        "line_no",
        F.when(~F.col("party_ok"), F.lit("bad_party")).otherwise(F.lit("bad_vote")).alias("reason"),
        "first_bad_issue",
        "raw_party",
    )


def vote_pattern(votes: tuple[str, ...] = VOTE_COLUMNS) -> Column:
    """The votes concatenated in issue order, e.g. 'yn?ynnyyy?nnyyny'."""
    return F.concat(*[F.col(c) for c in votes])


def holdout_cut(n: int) -> int:
    """Number of leading ballots that train the holdout models."""
    return n * HOLDOUT_TRAIN_NUMERATOR // HOLDOUT_TRAIN_DENOMINATOR


def holdout_split(valid: DataFrame, n: int) -> DataFrame:
    """Label each valid ballot 'train' (file-order head) or 'test'."""
    cut = holdout_cut(n)
    return valid.select(
        "row_id",
        "party",
        F.when(F.col("row_id") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


# --------------------------------------------------------------------------
# DuckDB renditions used as independent checks (views: ballots)
# --------------------------------------------------------------------------


def _norm_sql(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


_VOTE_OK_SQL = " AND ".join(f"coalesce({_norm_sql(c)} IN ('y', 'n', '?'), false)" for c in VOTE_COLUMNS)
_FIRST_BAD_SQL = (
    "CASE "
    + " ".join(
        f"WHEN NOT coalesce({_norm_sql(c)} IN ('y', 'n', '?'), false) THEN {i + 1}"
        for i, c in enumerate(VOTE_COLUMNS)
    )
    + " END"
)

NORMALISED_BALLOTS_SQL = f"""
SELECT file_name, line_no, party AS raw_party, {_norm_sql('party')} AS party,
       {", ".join(f"{_norm_sql(c)} AS {c}" for c in VOTE_COLUMNS)},
       coalesce({_norm_sql('party')} IN ('democrat', 'republican'), false) AS party_ok,
       CAST({_FIRST_BAD_SQL} AS INTEGER) AS first_bad_issue
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM ballots)
"""

VALID_BALLOTS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, file_name, line_no, party,
       {", ".join(VOTE_COLUMNS)}
FROM ({NORMALISED_BALLOTS_SQL}) WHERE party_ok AND first_bad_issue IS NULL
"""

BALLOT_QUARANTINE_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN NOT party_ok THEN 'bad_party' ELSE 'bad_vote' END AS reason,
       first_bad_issue, raw_party
FROM ({NORMALISED_BALLOTS_SQL}) WHERE NOT party_ok OR first_bad_issue IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
WITH v AS ({VALID_BALLOTS_SQL}), n AS (SELECT count(*) AS n FROM v)
SELECT row_id, party,
       CASE WHEN row_id <= (SELECT n * {HOLDOUT_TRAIN_NUMERATOR} // {HOLDOUT_TRAIN_DENOMINATOR} FROM n)
            THEN 'train' ELSE 'test' END AS split
FROM v
"""

VOTE_INDICATORS_SQL = f"""
SELECT row_id, party,
       {", ".join(f"CAST({c} = 'y' AS INTEGER) AS {c}_yes, CAST({c} = 'n' AS INTEGER) AS {c}_no" for c in VOTE_COLUMNS)}
FROM ({VALID_BALLOTS_SQL})
"""

FACTOR_LEVELS_SQL = f"""
WITH v AS ({VALID_BALLOTS_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM v" for c in ("party", *VOTE_COLUMNS))}
),
c AS (SELECT column_name, level, count(*) AS n_ballots FROM long GROUP BY ALL)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") AS INTEGER) AS code,
       n_ballots
FROM c
"""

VOTE_PATTERN_SQL = " || ".join(VOTE_COLUMNS)

VOTE_VECTOR_PROFILE_SQL = f"""
SELECT {VOTE_PATTERN_SQL} AS pattern,
       count(*) FILTER (WHERE party = 'democrat') AS n_democrat,
       count(*) FILTER (WHERE party = 'republican') AS n_republican
FROM ({VALID_BALLOTS_SQL}) GROUP BY 1
"""
