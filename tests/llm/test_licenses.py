import random

import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import LshConfig, find_licenses
from tillbook.llm.queries import license_scan


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def find_licenses_brute_force(docs):
    shingled_templates = [(name, shingles(text)) for name, text in TEMPLATES]
    scores = {}
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        for name, template_shingles in shingled_templates:
            if (
                containment := len(template_shingles & doc_shingles)
                / len(template_shingles)
            ) >= 0.8:
                scores[doc_id, name] = max(containment, scores.get((doc_id, name), 0))
    return scores


def matches(df):
    return {(row.doc_id, row.license): row.containment for row in df.collect()}


def test_finds_templates_at_any_offset_and_with_one_word_changed(spark):
    rng, docs = random.Random(1), []
    for template in TEMPLATES:
        for offset in range(9):
            notice_words = template.text.split()
            if offset % 2:
                notice_words[rng.randrange(len(notice_words))] = "changed"
            segments = (
                generate_text(len(docs), offset),
                " ".join(notice_words),
                generate_text(-len(docs), 7 * (offset % 3)),
            )
            docs.append((len(docs), "\n".join(segments)))
    expected = find_licenses_brute_force(docs)
    assert len(expected) > 5 * len(TEMPLATES)
    assert matches(find_licenses(table(spark, docs))) == expected


def test_sample_corpus_scan_matches_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    expected = {doc_id: [] for doc_id in docs["doc_id"]}
    for doc_id, name in sorted(
        find_licenses_brute_force(zip(docs["doc_id"], docs["text"], strict=True))
    ):
        expected[doc_id].append(name)
    assert any(expected.values())
    assert (
        collect_by_id(license_scan(spark, data_dir / "sf0.01"), "licenses") == expected
    )


def test_declared_license_version_is_best_match(spark, tmp_path):
    docs = [
        (1, "LICENSED under the GNU\nGeneral Public License -- version 3"),
        (2, generate_text(2)),
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(rows(license_scan(spark, tmp_path))) == [
        (1, "GPL-3.0", 1.0, ["GPL-2.0", "GPL-3.0"]),
        (2, None, None, []),
    ]


def test_widely_separated_shingles_do_not_match(spark):
    text = f"released under the {generate_text(1, 300)} under the MIT {generate_text(2, 300)} the MIT license"
    assert find_licenses(table(spark, [(1, text)])).isEmpty()


def test_finds_notice_at_end_of_very_long_text(spark):
    docs = [
        (1, f"{generate_text(1, 200_000)} All rights reserved"),
        (2, "All rights reserved. " * 20_000),
    ]
    assert (
        matches(find_licenses(table(spark, docs)))
        == find_licenses_brute_force(docs)
        != {}
    )


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, "All rights reserved") for doc_id in (20, 20, None)),
    ]
    result_df = find_licenses(
        with_conflicting_columns(table(spark, docs), "words", "license", "start")
    )
    assert sorted(rows(result_df), key=str) == [
        (doc_id, "all-rights-reserved", 1.0, 1, "all rights reserved")
        for doc_id in (20, None)
    ]
    assert find_licenses(table(spark, [])).isEmpty()


def test_report_includes_license_for_null_doc_id(spark, tmp_path):
    docs = table(spark, [(None, "All rights reserved"), (1, generate_text(1))])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(license_scan(spark, tmp_path), "license") == {
        None: "all-rights-reserved",
        1: None,
    }


@pytest.mark.parametrize(
    ("shingle_count", "similarity"), [(1, 1 / 8), (3, 3 / 8), (40, 4 / 9)]
)
@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_band_count_is_minimal_for_target_false_negative_rate(
    shingle_count, similarity, rows_per_band
):
    num_bands = LshConfig(rows_per_band=rows_per_band).bands(shingle_count, 0.8)
    band_miss_probability = 1 - similarity**rows_per_band
    assert (
        band_miss_probability**num_bands
        <= 0.001
        < band_miss_probability ** (num_bands - 1)
    )


def test_finds_custom_template_with_two_rows_per_band(spark):
    template = LicenseTemplate("house", generate_text(5, 30))
    docs = table(
        spark, [(1, f"{generate_text(1)} {template.text}"), (2, generate_text(2))]
    )
    result_df = find_licenses(
        docs, [template], banding=LshConfig(12, 6, rows_per_band=2)
    )
    assert matches(result_df) == {(1, "house"): 1.0}


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(table(spark, []), [LicenseTemplate("MIT", "MIT License")])


def test_scan_runs_no_python_on_executors(spark, data_dir):
    assert not regex.search(
        "Python|Arrow|RDD", get_physical_plan(license_scan(spark, data_dir / "sf0.001"))
    )
