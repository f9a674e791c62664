"""Reports, exports and current rows of the flat draw table against a plain-Python reading of the tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sluice.plans import exports, runs
from sluice.schemas import FLAT_COLUMNS, NUMBER_COLUMNS
from tests.test_avro import read_record
from tests.test_topic_bruteforce import SMALL

SCALES = ["odd", "sf0.001"]


def real_day(text):
    """The day of a M/D/YYYY text, or None."""
    found = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return dt.date(int(found[3]), int(found[1]), int(found[2])) if found else None
    except ValueError:
        return None


def day_text(text):
    return str(real_day(text) or text) if text is not None else None


def any_day(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return real_day(text)


def stored(folder):
    return pq.read_table(f"{folder}/draw_results.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_the_newest_record_of_a_date_wins_whole(spark, data_root, scale):
    folder, newest = str(data_root / scale), {}
    for r in pq.read_table(f"{folder}/topic_messages.parquet").to_pylist():
        rec = read_record(r["value"]) if r["topic"] == "draws.avro" and r["value"] is not None else None
        if rec and len(rec[1]) >= 6 and all(x in SMALL for x in rec[1][:6]) and (rec[2] is None or rec[2] in SMALL):
            place, day = (r["timestamp"], r["partition"], r["offset"]), day_text(rec[0])
            if day not in newest or place > newest[day][0]:
                newest[day] = (place, (day, *rec[1][:6], rec[2], rec[3]))
    found = Counter(map(tuple, runs.current_draws(spark, folder).collect()))
    assert found == Counter(row for _, row in newest.values())


@pytest.mark.parametrize("scale", SCALES)
def test_numbers_are_counted_once_a_draw(spark, data_root, scale):
    folder = data_root / scale
    draws = {(any_day(r["draw_date"]), *(r[c] for c in NUMBER_COLUMNS)) for r in stored(folder)}
    draws, days = {d for d in draws if None not in d}, defaultdict(list)
    for day, *numbers in draws:
        for number in set(numbers[:5]):
            days[number, False].append(day)
        days[numbers[5], True].append(day)
    found = runs.winning_number_frequency(spark, str(folder)).collect()
    assert {(r.number, r.is_sixth): (r.draws, r.share, r.last_draw_date) for r in found} == {
        k: (len(v), len(v) / len(draws), str(max(v))) for k, v in days.items()
    }


@pytest.mark.parametrize("scale", SCALES)
def test_exported_files_are_ordered_and_load_again(spark, data_root, scale, tmp_path):
    folder, years = data_root / scale, defaultdict(list)
    good = [r for r in stored(folder) if any_day(r["draw_date"]) and all(r[c] is not None and r[c] >= 0 for c in NUMBER_COLUMNS)]
    for r in good:
        multiplier = r["multiplier"]
        years[any_day(r["draw_date"]).year].append((any_day(r["draw_date"]), *(r[c] for c in NUMBER_COLUMNS), (multiplier is not None, multiplier or 0)))
    want = {}
    for year, rows in years.items():
        want[year, 1] = "Draw Date,Winning Numbers,Multiplier"
        for i, (day, *numbers, (given, multiplier)) in enumerate(sorted(rows), 2):
            want[year, i] = f"{day:%m/%d/}{day.year:04d},{' '.join(f'{n:02d}' for n in numbers)},{multiplier if given else ''}"
    found = runs.draw_file_export(spark, str(folder))
    assert {(r.year, r.line_no): r.line for r in found.collect()} == want
    lines = found.selectExpr("xxhash64(year, line_no) line_id", "string(year) file_path", "line_no", "line", "current_timestamp() file_time")
    lines.write.parquet(str(tmp_path / "draw_lines.parquet"))
    loaded = runs.csv_to_table_batch(spark, str(tmp_path)).select(*FLAT_COLUMNS[:-1]).collect()
    assert Counter(map(tuple, loaded)) == Counter((str(any_day(r["draw_date"])), *(r[c] for c in FLAT_COLUMNS[1:-1])) for r in good)
    rejected = exports.rejected_rows(spark.read.parquet(str(folder / "draw_results.parquet")))
    assert rejected.count() == len(stored(folder)) - len(good)
