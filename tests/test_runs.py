"""Runnable jobs write the expected files and reports."""

from __future__ import annotations

import glob
import os

import pytest

from decanter.operators.validate import InvalidSalesError
from decanter.plans import runs
from tests.golden_lines import write_golden


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def _num(text: str):
    return None if text == "null" else float(text)


def _lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_family_counts_tsv_and_skipped_report(spark, golden_dir, scratch_dir):
    report = runs.run_family_counts(spark, golden_dir, scratch_dir)
    assert report == {"families": 4, "skipped_short_lines": 0}
    assert _lines(os.path.join(scratch_dir, "family_counts")) == ["MISC\t2", "RUM\t2", "VODKA\t1", "WHISKEY\t3"]


def test_summary_tsv_keeps_nulls_and_order(spark, golden_dir, scratch_dir):
    report = runs.run_city_month_summary(spark, golden_dir, scratch_dir)
    assert report == {"quarantined": 0}
    assert _lines(os.path.join(scratch_dir, "city_month_summary")) == [
        "01\tALDEN\tnull\tnull\tOther\t7.0",
        "01\tAlden\t-93.5\t41.5\tWhiskies\t150.75",
        "02\tAlden\t-93.5\t41.5\tImported\t7.5",
        "03\t\tnull\tnull\tOther\t1.25",
        "12\tBrook\t-91.0\t42.0\tRum\t1.23456785E7",
    ]


def test_enriched_lines_end_in_a_tab(spark, golden_dir, scratch_dir):
    runs.run_enriched_sales(spark, golden_dir, scratch_dir, in_place=True)
    lines = _lines(os.path.join(scratch_dir, "enriched_sales"))
    assert len(lines) == 8 and all(line.endswith("\t") for line in lines)
    assert "INV-07\t03\t\t1.25\tPOINT (null,null)\tOther\t" in lines


def test_validation_can_stop_the_run(spark, scratch_dir):
    from tests.conftest import tables

    with pytest.raises(InvalidSalesError):
        runs.run_validate_sales(spark, tables("odd"), scratch_dir, on_error="fail")


@pytest.mark.parametrize("job", sorted(runs.RUNS))
def test_every_runnable_job_writes_its_outputs(spark, scratch_dir, job, capsys):
    from decanter.__main__ import main
    from tests.conftest import tables

    out = os.path.join(scratch_dir, "out")
    main([job, "--tables", tables("sf0.001"), "--out", out])
    report = capsys.readouterr().out.strip().splitlines()[-1]
    assert f'"job": "{job}"' in report
    written = [d for d in os.listdir(out) if not d.startswith((".", "_"))]
    assert written


def test_summary_run_matches_batch_job(spark, scratch_dir):
    from decanter.plans import batch
    from tests.conftest import tables

    folder = tables("sf0.001")
    runs.run_city_month_summary_external_labels(spark, folder, scratch_dir)
    def parse(line):
        month, city, lon, lat, label, total = line.split("\t")
        return (month, city, _num(lon), _num(lat), None if label == "null" else label, float(total))

    got = {parse(line) for line in _lines(os.path.join(scratch_dir, "city_month_summary"))}
    expected = {tuple(r) for r in batch.city_month_summary_external_labels(spark, folder).collect()}
    assert got == expected
    report = runs.run_legacy_enriched_summary(spark, folder, os.path.join(scratch_dir, "legacy"))
    archive = batch.read_enriched(spark, folder)
    usable = batch.legacy_enriched_summary(spark, folder)
    assert report["skipped_lines"] > 0
    assert len(_lines(os.path.join(scratch_dir, "legacy", "legacy_summary"))) == usable.count()
    assert archive.count() > report["skipped_lines"]
