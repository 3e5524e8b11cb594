"""Tests for masking policies and publishing tables to shares."""

from collections import Counter
from urllib.parse import unquote

import pytest

from spokehouse.operators.access import find_unusable_table_grants
from spokehouse.operators.masking import MaskedTable, MaskingPolicy
from spokehouse.schemas import BIGINT, TABLES
from spokehouse.sources.mask_bindings import MaskBindings
from spokehouse.sources.shares import publish
from tests.support import to_multiset, create_df

POLICY = MaskingPolicy(("ANALYST",), BIGINT, 0)
STORED_ROWS = Counter([(1990, 2, "a"), (None, 1, "b")])


@pytest.fixture
def riders(spark):
    return MaskedTable(
        create_df(spark, "born bigint, gender bigint, plan string", STORED_ROWS)
    )


def test_policy_masks_values_and_nulls_until_removed(riders):
    masked_table = riders.with_policy(POLICY, "born", "gender")
    assert to_multiset(masked_table.read_as("ANALYST")) == STORED_ROWS
    for role in ("DEVELOPER", "analyst", None):
        assert to_multiset(masked_table.read_as(role)) == Counter(
            [(0, 0, "a"), (0, 0, "b")]
        )
    assert (
        to_multiset(masked_table.without_policy("born", "gender").read_as("DEVELOPER"))
        == STORED_ROWS
    )


def test_filters_do_not_leak_masked_values(riders):
    masked_df = riders.with_policy(POLICY, "born").read_as("DEVELOPER")
    assert masked_df.filter("born = 1990 OR born IS NULL").isEmpty()


def test_column_policy_overrides_tag_policy_and_types_must_match(riders):
    tagged_table = riders.with_tag_policy("personal", POLICY)
    tagged_table = tagged_table.with_tag("personal", "BORN", "gender", "plan")
    masked_table = tagged_table.with_policy(MaskingPolicy((), BIGINT, -1), "gender")
    assert to_multiset(masked_table.read_as("DEVELOPER")) == Counter(
        [(0, -1, "a"), (0, -1, "b")]
    )
    with pytest.raises(TypeError):
        riders.with_policy(POLICY, "plan")


def test_new_reader_applies_persisted_mask_bindings(spark, riders, tmp_path):
    def read_as_role(role, table_name="riders"):
        return to_multiset(
            MaskBindings(spark, str(tmp_path))
            .applied_to(riders, table_name)
            .read_as(role)
        )

    bindings = MaskBindings(spark, str(tmp_path))
    bindings.define_policy("zero", POLICY)
    bindings.bind_tag("personal", "zero")
    bindings.set_tag("riders", "personal", "pii", "BORN", "gender")
    assert read_as_role("DEVELOPER") == Counter([(0, 0, "a"), (0, 0, "b")])
    assert (
        read_as_role("ANALYST")
        == read_as_role("DEVELOPER", "other table")
        == STORED_ROWS
    )
    bindings.set_tag("riders", "personal", None, "born", "gender")
    assert read_as_role("DEVELOPER") == STORED_ROWS
    bindings.set_policy("riders", "misspelled", "born")
    with pytest.raises(LookupError, match="misspelled"):
        read_as_role("DEVELOPER")


def test_any_table_grant_requires_usage_privilege(spark):
    role_grants = [
        ("lost", "INSERT", "TABLE", "D.S.T"),
        ("lost", "USAGE", "DATABASE", "D"),
        ("writer", "DELETE", "TABLE", "D.S.T"),
        ("writer", "USAGE", "SCHEMA", "D.S"),
        ("writer", "USAGE", "ROLE", "lost"),
    ]
    rows = [(role, "ROLE", *privilege) for role, *privilege in role_grants]
    grants_df = create_df(spark, TABLES["access_grants"], rows)
    assert find_unusable_table_grants(grants_df).collect() == [
        ("ROLE", "lost", "INSERT", "D.S.T")
    ]


def create_grants_df(spark, *share_table_pairs):
    rows = [
        (share, "SHARE", "ALL", *securable)
        for share, table in share_table_pairs
        for securable in (("DATABASE", "D"), ("SCHEMA", "D.S"), ("TABLE", table))
    ]
    return create_df(spark, TABLES["access_grants"], rows)


def read_shared_tables(spark, output_dir):
    def parse_partition_value(path):
        return unquote(path.name.partition("=")[2])

    return {
        (
            parse_partition_value(table_dir.parent),
            parse_partition_value(table_dir),
        ): to_multiset(spark.read.parquet(str(table_dir)))
        for table_dir in output_dir.glob("shared_with=*/*")
    }


def test_publish_writes_only_granted_tables_and_overwrites_on_rerun(spark, tmp_path):
    strings_df = create_df(spark, "x string", [("a",), ("a",), (None,)])
    grants = [("one", "D.S.A"), ("one", "D.S.B"), ("../two", "D.S.A")]
    output_dir = tmp_path / "published"
    for row_count in (3, 2, 0):
        tables = {
            "D.S.A": strings_df,
            "D.S.B": spark.range(row_count),
            "D.S.SECRET": spark.range(1),
        }
        report_df = publish(
            create_grants_df(spark, *grants), tables, str(output_dir)
        ).published
        assert to_multiset(report_df) == Counter(
            (*pair, tables[pair[1]].count()) for pair in grants
        )
        assert read_shared_tables(spark, output_dir) == {
            pair: to_multiset(tables[pair[1]]) for pair in grants
        }
        assert list(tmp_path.iterdir()) == [output_dir]


def test_revoked_shared_table_is_truncated_and_reported(spark, tmp_path):
    publish(
        create_grants_df(spark, ("one", "D.S.A")),
        {"D.S.A": spark.range(2)},
        str(tmp_path),
    )
    result = publish(create_grants_df(spark), {"D.S.A": spark.range(5)}, str(tmp_path))
    assert result.published.isEmpty()
    assert to_multiset(result.revoked) == Counter([("one", "D.S.A", 2)])
    assert read_shared_tables(spark, tmp_path) == {("one", "D.S.A"): {}}


def test_partial_publish_preserves_other_granted_tables(spark, tmp_path):
    grants_df = create_grants_df(spark, ("one", "D.S.A"), ("one", "D.S.B"))
    for table_name in ("D.S.A", "D.S.B"):
        assert publish(
            grants_df, {table_name: spark.range(1)}, str(tmp_path)
        ).revoked.isEmpty()
    assert list(read_shared_tables(spark, tmp_path).values()) == [{(0,): 1}] * 2
