"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from courier.plans import archive, text

from .conftest import data_root
from .helpers import duck_rows

FOLDERS = ["sf0.01", "odd"]
WS = r"[ \t\n\x0B\f\r]"


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_senders_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = duck_rows(d, "SELECT count(DISTINCT from_addr) FROM mail_records")[0][0]
    est = archive.approx_distinct_senders(spark, d).first().est_senders
    assert abs(est - exact) <= math.ceil(0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_folders_per_user_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = dict(
        duck_rows(
            d,
            "SELECT mail_fields['UserName'], count(DISTINCT mail_fields['FolderName']) FROM mail_records "
            "WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL GROUP BY 1",
        )
    )
    est = {r.user_name: r.est_folders for r in archive.approx_folders_per_user(spark, d).collect()}
    assert set(est) == set(exact)
    for user, n in exact.items():
        assert est[user] >= 1 and abs(est[user] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ratio_quantiles_within_rank_error(spark, folder):
    d = os.path.join(data_root(), folder)
    ratios = [
        r[0]
        for r in duck_rows(
            d,
            f"SELECT CASE WHEN length(regexp_replace(body, '{WS}', '', 'g')) > 0 THEN len(regexp_extract_all(body, '\\p{{L}}')) "
            f"/ length(regexp_replace(body, '{WS}', '', 'g')) END FROM (SELECT DISTINCT uuid, body FROM mail_records)",
        )
        if r[0] is not None
    ]
    n = len(ratios)
    got = {round(r.q, 2): r.value for r in text.approx_letter_ratio_quantiles(spark, d).collect()}
    assert sorted(got) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for q, v in got.items():
        assert any(abs(v - x) < 1e-12 for x in ratios)
        at_or_below = sum(1 for x in ratios if x <= v + 1e-12)
        below = sum(1 for x in ratios if x < v - 1e-12)
        assert at_or_below >= (q - 0.01) * n and below <= (q + 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = os.path.join(data_root(), folder)
    counts = dict(
        duck_rows(
            d,
            "SELECT t, count(*) FROM (SELECT unnest(list_filter(regexp_extract_all(lower(body), '[a-z]+'), "
            "lambda x: length(x) <= 76)) AS t FROM (SELECT DISTINCT uuid, body FROM mail_records)) GROUP BY 1",
        )
    )
    total = sum(counts.values())
    got = {r.term: r.est_n for r in text.approx_top_terms(spark, d).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.005 * total for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.001 * total for t in got)
