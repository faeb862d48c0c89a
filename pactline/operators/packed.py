"""Snapshots packed into one row per record version, with a bitmask of the days it appears on.

Records are snapshotted nightly but rarely change. Packing takes one shuffle, deduplicates rows,
and produces a much smaller table for downstream joins. A packed row has a ``day_block``, which
identifies 64 consecutive days, and a ``days`` bitmask with one bit for each day of that block.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, zero_if_null
from pactline.operators.joins import join_groups
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import preceding_rows_frame
from pactline.session import aggregation_task_count, shuffle_partitions, sort_task_count
from pactline.sources.scratch import materialize

_BLOCK, _DAYS = "day_block", "days"
_BLOCK_LENGTH = 64
_SPAN_LENGTH = 16
_STACKED_FLAG = "_stacked"
_MAX_COLLECTED_ROWS = 256


def pack_days(snapshots: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``snapshot_day``, packing the days into a bitmask."""
    day_columns = {
        _BLOCK: _block_index("snapshot_day"),
        _DAYS: _day_bitmask("snapshot_day"),
    }
    encoded = _coalesce_for_packing(snapshots).withColumns(day_columns)
    return merge_days(encoded, *snapshots.drop("snapshot_day").columns)


def pack_days_with_duplicates(snapshots: DataFrame) -> DataFrame:
    """Like ``pack_days``, but preserve duplicates so that joins and unpacking reproduce them.

    Within a span of days, a version's n-th row holds the days on which it occurs at least n times.
    Rows with a null ``snapshot_day`` are dropped.
    """
    value_columns = snapshots.drop("snapshot_day").columns
    block_offset = F.pmod(F.unix_date("snapshot_day"), _BLOCK_LENGTH)
    span_offset = block_offset % _SPAN_LENGTH
    encoded = _coalesce_for_packing(
        snapshots.filter(F.col("snapshot_day").isNotNull())
    ).withColumns(
        {
            _BLOCK: _block_index("snapshot_day"),
            "_span": block_offset - span_offset,
            "_place": span_offset,
        }
    )
    count_columns = [f"_count_{n}" for n in range(_SPAN_LENGTH)]
    day_counts = encoded.groupBy(*value_columns, _BLOCK, "_span").agg(
        *(
            F.count_if(F.col("_place") == n).alias(name)
            for n, name in enumerate(count_columns)
        )
    )
    copies = day_counts.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.greatest(*count_columns)))
    )
    span_mask = sum(
        (F.col(c) >= F.col("_copy")).cast("long") * 2**n
        for n, c in enumerate(count_columns)
    )
    return copies.select(
        *value_columns,
        _BLOCK,
        F.call_function("shiftleft", span_mask, "_span").alias(_DAYS),
    )


def merge_days(packed: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Group packed rows by ``columns`` and block, merging their day masks with bitwise OR."""
    return packed.groupBy(*columns, _BLOCK).agg(F.bit_or(_DAYS).alias(_DAYS))


def unpack_days(packed: DataFrame, *partition_keys: str) -> DataFrame:
    """Explode each packed row into one row per ``snapshot_day``.

    Rows are repartitioned across all tasks before they are exploded. If ``partition_keys`` match
    the keys of a downstream window, that window needs no additional shuffle.
    """
    repartitioned = packed.repartition(
        shuffle_partitions(packed.sparkSession), *partition_keys
    )
    return unpack_without_shuffle(repartitioned)


def unpack_without_shuffle(packed: DataFrame) -> DataFrame:
    """Like ``unpack_days`` without a shuffle, for rows that are aggregated immediately after."""
    exploded = _explode_offsets(packed).filter(F.bit_get(_DAYS, "_offset") == 1)
    return exploded.select(*_value_columns(packed), _offset_to_date(F.col("_offset")))


def unpack_for_write(packed: DataFrame) -> DataFrame:
    """Like ``unpack_days``, for a day-partitioned write with no further shuffle.

    The packed rows are materialized, counted and split into spans of days. Each task gets a bounded
    number from adjacent spans, so each day lands in few files and large days are split across tasks.
    """
    packed = materialize(packed)
    return unpack_by_span(packed, count_unpacked_rows(packed))


def unpack_by_span(packed: DataFrame, expected_rows: int) -> DataFrame:
    """Like ``unpack_for_write`` without materializing, given an estimated unpacked row count."""
    span_starts = F.explode(
        F.sequence(F.lit(0), F.lit(_BLOCK_LENGTH - 1), F.lit(_SPAN_LENGTH))
    )
    span_mask = F.call_function(
        "shiftleft", F.lit(2**_SPAN_LENGTH - 1).cast("long"), "_span"
    )
    by_span = _apply_day_mask(packed.withColumn("_span", span_starts), span_mask)
    num_partitions = sort_task_count(packed.sparkSession, expected_rows)
    repartitioned = by_span.repartitionByRange(
        num_partitions, _BLOCK, "_span", F.xxhash64(*_value_columns(packed))
    )
    return unpack_without_shuffle(repartitioned.drop("_span"))


def unpack_with_daily_values(
    packed: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    column: str,
    num_partitions: int,
) -> DataFrame:
    """Unpack into ``num_partitions`` partitions, adding ``column`` from ``daily`` by key and day.

    ``daily`` must have one row per key and day. Its values are joined per block before exploding.
    """
    values_by_day = F.map_from_entries(
        F.collect_list(F.struct("snapshot_day", column))
    ).alias(column)
    blocks = daily.groupBy(*keys, _block_index("snapshot_day").alias(_BLOCK)).agg(
        values_by_day
    )
    joined = join_groups(packed, blocks, [*keys, _BLOCK]).repartition(num_partitions)
    return unpack_without_shuffle(joined).withColumn(
        column, F.col(column)[F.col("snapshot_day")]
    )


def count_unpacked_rows(packed: DataFrame) -> int:
    """Return the number of rows that unpacking would produce. Triggers a count job."""
    return packed.agg(F.sum(F.bit_count(_DAYS))).first()[0] or 0


def block_start() -> Column:
    """Return the first day of a packed row's block."""
    return F.date_from_unix_date(F.col(_BLOCK) * _BLOCK_LENGTH)


def block_start_of(day: date) -> date:
    """Return the first day of the block that contains ``day``."""
    return day - timedelta((day - date(1970, 1, 1)).days % _BLOCK_LENGTH)


def compare_by_day(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two merged tables per row and day, with 0/1 presence flags ``before`` and ``after``."""
    sides = {"before": old, "after": new}
    unioned = union_by_name(
        df.withColumn(side, F.col(_DAYS)) for side, df in sides.items()
    )
    merged = unioned.groupBy(*_value_columns(old), _BLOCK).agg(
        *(
            zero_if_null(F.bit_or(mask_col)).alias(mask_col)
            for mask_col in (_DAYS, *sides)
        )
    )
    exploded = _explode_offsets(merged).filter(F.bit_get(_DAYS, "_offset") == 1)
    presence_flags = [
        F.bit_get(side, "_offset").cast("long").alias(side) for side in sides
    ]
    return exploded.select(
        *_value_columns(old), _offset_to_date(F.col("_offset")), *presence_flags
    )


def summarize_snapshot_days(history: DataFrame) -> DataFrame:
    """Pack the days of each ``id``, with a ``repeated`` mask of days that may have duplicates.

    XOR parity identifies the days with an even row count. If two rows on each of those days don't
    account for the record's total, all of its days in the block are duplicate candidates.
    """
    day_bit = _day_bitmask("snapshot_day")
    day_mask = F.bit_or(day_bit)
    even_mask = day_mask.bitwiseXOR(F.bit_xor(day_bit))
    count_matches = F.count("*") == F.bit_count(day_mask) + F.bit_count(even_mask)
    return history.groupBy("id", _block_index("snapshot_day").alias(_BLOCK)).agg(
        day_mask.alias(_DAYS),
        F.when(count_matches, even_mask).otherwise(day_mask).alias("repeated"),
    )


def find_duplicate_candidates(day_summary: DataFrame) -> DataFrame:
    """Return a superset of the (``id``, ``snapshot_day``) pairs with duplicates or a null day."""
    exploded = _explode_offsets(day_summary.filter(~F.col("repeated").eqNullSafe(0)))
    is_candidate = F.coalesce(
        F.bit_get("repeated", "_offset") == 1, F.col("_offset") == 0
    )
    return exploded.filter(is_candidate).select("id", _offset_to_date(F.col("_offset")))


def find_snapshot_gaps(day_summary: DataFrame) -> DataFrame:
    """Return each ``id`` and ``snapshot_day`` with ``gap`` missing days before the next snapshot."""
    day_mask = F.col(_DAYS)
    run_ends = day_mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(day_mask, 1)))
    run_starts = day_mask.bitwiseAND(F.bitwise_not(F.shiftleft(day_mask, 1)))
    edges = _explode_offsets(day_summary).filter(
        F.bit_get(run_starts.bitwiseOR(run_ends), "_offset") == 1
    )
    edge_days = edges.select(
        "id",
        _offset_to_date(F.col("_offset")),
        F.bit_get(run_ends, "_offset").alias("ends"),
    )
    next_day = F.lead("snapshot_day").over(
        Window.partitionBy("id").orderBy("snapshot_day")
    )
    with_gaps = edge_days.withColumn("gap", F.datediff(next_day, "snapshot_day") - 1)
    return with_gaps.filter((F.col("ends") == 1) & (F.col("gap") > 0)).drop("ends")


def unpack_first_day(packed: DataFrame) -> DataFrame:
    """Like ``unpack_days``, but return only the earliest day of each packed row."""
    offset = F.instr(F.reverse(F.bin(_DAYS)), "1") - 1
    return packed.select(*_value_columns(packed), _offset_to_date(offset))


def lookup_on_day(df: DataFrame, packed: DataFrame, key: str, day: str) -> DataFrame:
    """Add the values of record ``key`` on exactly ``day``, or nulls if it has no snapshot then.

    ``key`` is joined to ``id`` in ``packed``. Conflicting versions on that day yield one row each.
    """
    join_condition = [
        F.col(key) == F.col("id"),
        _block_index(day) == F.col(_BLOCK),
        F.col(_DAYS).bitwiseAND(_day_bitmask(day)) != 0,
    ]
    return df.join(packed, join_condition, "left").drop("id", _BLOCK, _DAYS)


def join_by_day(packed: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two packed tables on ``keys`` and day, using null-safe key equality."""
    joined = _join_by_block(packed, other, keys, "inner")
    return _apply_day_mask(joined, F.col("_other_days")).drop("_other_days")


def left_join_by_day(
    packed: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``join_by_day``, but keep unmatched days, with nulls in the columns from ``other``."""
    gaps = merge_days(other, *keys).withColumn(_DAYS, F.bitwise_not(_DAYS))
    joined = _join_by_block(packed, union_by_name([other, gaps]), keys, "left")
    return _apply_day_mask(joined, F.coalesce("_other_days", _DAYS)).drop("_other_days")


def shift_days(packed: DataFrame, num_days: Column) -> DataFrame:
    """Shift each row's days by ``num_days``. A row that then spans two blocks is split in two."""
    block = F.col(_BLOCK) + _days_to_blocks(num_days)
    bit_shift = F.pmod(num_days, _BLOCK_LENGTH)
    shifted_mask = F.call_function("shiftleft", F.col(_DAYS), bit_shift)
    overflow_mask = F.call_function(
        "shiftrightunsigned", F.col(_DAYS), _BLOCK_LENGTH - bit_shift
    )
    parts = F.array(
        F.struct(block.alias(_BLOCK), shifted_mask.alias(_DAYS)),
        F.struct(
            (block + 1).alias(_BLOCK), F.when(bit_shift > 0, overflow_mask).alias(_DAYS)
        ),
    )
    return packed.select(*_value_columns(packed), F.inline(parts)).filter(
        F.col(_DAYS) != 0
    )


def max_by_day(packed: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum of ``column`` for each group and day, in packed form.

    The first pass salts each group by ``id`` and keeps at most one row per day and salt value,
    so the final pass stays small regardless of how many records the group has.
    """
    # Break ties by the most days, which minimizes the output rows. The ordering is total, so
    # task retries are deterministic.
    order_by = [F.desc(column), F.bit_count(_DAYS).desc(), _DAYS]

    def keep_daily_max(df: DataFrame, *salt_columns: Column) -> DataFrame:
        desc_window = Window.partitionBy(*keys, _BLOCK, *salt_columns).orderBy(
            *order_by
        )
        outranked_mask = zero_if_null(
            F.bit_or(_DAYS).over(preceding_rows_frame(desc_window))
        )
        return _apply_day_mask(df, F.bitwise_not(outranked_mask)).select(
            *keys, column, _BLOCK, _DAYS
        )

    salt = F.pmod(F.xxhash64("id"), shuffle_partitions(packed.sparkSession))
    return keep_daily_max(keep_daily_max(packed, salt))


def filter_to_daily_max(
    packed: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Restrict each row to the days on which its ``column`` is the group maximum, keeping ties.

    Like ``with_daily_max_values`` and ``filter_to_listed_values``, this processes each group in one
    task, and needs no shuffle if the rows are already partitioned by a subset of ``keys``.
    """
    desc_window = Window.partitionBy(*keys, _BLOCK).orderBy(F.desc(column))
    is_first_in_rank = F.rank().over(desc_window) == F.row_number().over(desc_window)
    with_mask = packed.withColumn(
        "_beaten",
        F.when(
            is_first_in_rank, F.bit_or(_DAYS).over(preceding_rows_frame(desc_window))
        ),
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outranked_mask = zero_if_null(F.bit_or("_beaten").over(running_window))
    return _apply_day_mask(with_mask, F.bitwise_not(outranked_mask)).drop("_beaten")


def with_daily_max_values(
    packed: DataFrame, keys: Sequence[str], column: str, is_eligible: Column
) -> DataFrame:
    """Replace ``column`` with an array of the group's daily maxima, masked to the row's days.

    The array has at most one entry per day. Ineligible rows don't contribute and get an empty one.
    """
    desc_window = Window.partitionBy(*keys, _BLOCK).orderBy(F.desc(column))
    eligible_mask = zero_if_null(F.when(is_eligible, F.col(_DAYS)))
    max_mask = eligible_mask.bitwiseAND(
        F.bitwise_not(
            zero_if_null(
                F.bit_or(eligible_mask).over(preceding_rows_frame(desc_window))
            )
        )
    )
    with_mask = packed.withColumn("_led", max_mask)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_entry = F.when(
        F.col("_led") != 0, _value_days_struct(F.col(column), F.col("_led"))
    )
    with_maxima = with_mask.withColumn(
        column, F.collect_list(max_entry).over(full_window)
    ).drop("_led")
    masked_entries = F.transform(
        column,
        lambda entry: _value_days_struct(
            entry["_value"], entry["_on"].bitwiseAND(eligible_mask)
        ),
    )
    return with_maxima.withColumn(
        column, F.filter(masked_entries, lambda entry: entry["_on"] != 0)
    )


def filter_to_listed_values(
    packed: DataFrame,
    keys: Sequence[str],
    column: str,
    list_col: str,
    is_exempt: Column,
) -> DataFrame:
    """Restrict each row to the days on which a row in its group lists its ``column`` value.

    ``list_col`` holds arrays from ``with_daily_max_values``. Exempt rows keep all their days.
    """
    lookup_entry = F.array(_value_days_struct(F.col(column), F.lit(None).cast("long")))
    entries = packed.select("*", F.inline(F.concat(lookup_entry, list_col))).drop(
        list_col
    )
    listed_mask = F.bit_or("_on").over(Window.partitionBy(*keys, _BLOCK, "_value"))
    masked = _apply_day_mask(
        entries, F.when(is_exempt, F.col(_DAYS)).otherwise(listed_mask)
    )
    return masked.filter(F.col("_on").isNull()).drop("_value", "_on")


def union_by_key(
    packed: DataFrame, other: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Union both tables and repartition by ``key``, so that ``join_stacked`` needs no shuffle.

    Rows from ``other`` satisfy ``is_stacked`` and are null in the remaining columns of ``packed``.
    """
    nested = other.select(
        key, _BLOCK, _DAYS, F.struct(*_value_columns(other), _DAYS).alias(_STACKED_FLAG)
    )
    return union_by_name([packed, nested]).repartition(num_partitions, key)


def is_stacked() -> Column:
    """Return whether a row came from the second input of ``union_by_key``."""
    return F.col(_STACKED_FLAG).isNotNull()


def join_stacked(unioned: DataFrame, key: str) -> DataFrame:
    """Like ``join_by_day``, for two tables combined by ``union_by_key``.

    The second table must have few rows per key and block.
    """
    matches = F.collect_list(_STACKED_FLAG).over(Window.partitionBy(key, _BLOCK))
    with_matches = unioned.withColumn("_matches", matches).filter(~is_stacked())
    joined = with_matches.withColumn(_STACKED_FLAG, F.explode("_matches"))
    match = F.col(_STACKED_FLAG)
    field_names = unioned.schema[_STACKED_FLAG].dataType.names
    right_columns = {
        name: match[name] for name in field_names if name not in (key, _DAYS)
    }
    return (
        _apply_day_mask(joined, match[_DAYS])
        .withColumns(right_columns)
        .drop(_STACKED_FLAG, "_matches")
    )


def find_keys_with_shared_ids(packed: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that share an ``id`` with another value on the same day."""
    merged = merge_days(packed.repartition("id", _BLOCK), "id", key)
    id_window = Window.partitionBy("id", _BLOCK)
    has_overlap = F.sum(F.bit_count(_DAYS)).over(id_window) > F.bit_count(
        F.bit_or(_DAYS).over(id_window)
    )
    return merged.withColumn("_shared", has_overlap).filter("_shared").select(key)


def find_skewed_keys(packed: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values with too many rows in a block for ``join_stacked``."""
    return (
        packed.groupBy(key, _BLOCK)
        .count()
        .filter(F.col("count") > _MAX_COLLECTED_ROWS)
        .select(key)
    )


def flag_by_day(packed: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Split each row into days with and without a match in ``keys``, which must be distinct."""
    joined = _join_by_block(packed, keys, _value_columns(keys), "left")
    flagged = joined.withColumn(flag_col, F.explode(F.lit([True, False])))
    matched_mask = zero_if_null("_other_days")
    day_mask = F.when(F.col(flag_col), matched_mask).otherwise(
        F.bitwise_not(matched_mask)
    )
    return _apply_day_mask(flagged, day_mask).drop("_other_days")


def _value_columns(packed: DataFrame) -> list[str]:
    return [column for column in packed.columns if column not in (_BLOCK, _DAYS)]


def _coalesce_for_packing(snapshots: DataFrame) -> DataFrame:
    return snapshots.coalesce(aggregation_task_count(snapshots.sparkSession))


def _value_days_struct(value: Column, day_mask: Column) -> Column:
    return F.struct(value.alias("_value"), day_mask.alias("_on"))


def _explode_offsets(packed: DataFrame) -> DataFrame:
    return packed.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_LENGTH - 1)))
    )


def _days_to_blocks(num_days: Column) -> Column:
    return F.floor(num_days / _BLOCK_LENGTH).cast("int")


def _block_index(day: str) -> Column:
    return _days_to_blocks(F.unix_date(day))


def _day_bitmask(day: str) -> Column:
    offset = F.pmod(F.unix_date(day), _BLOCK_LENGTH)
    return F.call_function("shiftleft", F.lit(1).cast("long"), offset)


def _offset_to_date(offset: Column) -> Column:
    return F.date_from_unix_date(F.col(_BLOCK) * _BLOCK_LENGTH + offset).alias(
        "snapshot_day"
    )


def _join_by_block(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return join_groups(
        df, other.withColumnRenamed(_DAYS, "_other_days"), [*keys, _BLOCK], how
    )


def _apply_day_mask(packed: DataFrame, day_mask: Column) -> DataFrame:
    return packed.withColumn(_DAYS, F.col(_DAYS).bitwiseAND(day_mask)).filter(
        F.col(_DAYS) != 0
    )
