"""Role-based column masking.

Masking applies only to job output. It does not protect against direct access to the files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, lower, when
from pyspark.sql.types import DataType

from spokehouse.functions.columns import quoted


@dataclass(frozen=True)
class MaskingPolicy:
    """Masks values of one type with ``replacement`` for all roles except ``clear_roles``.

    Nulls are masked too. Only the reader's own role is checked; inherited roles are ignored.
    """

    clear_roles: tuple[str, ...]
    data_type: DataType
    replacement: Any

    def apply(self, value: Column, role: Column) -> Column:
        """Return the original value for authorized roles and the replacement otherwise."""
        masked_value = lit(self.replacement).cast(self.data_type)
        return when(role.isin(list(self.clear_roles)), value).otherwise(masked_value)


@dataclass(frozen=True)
class MaskedTable:
    """A table with column masking policies, assigned directly or through tags.

    Masks are applied directly after the scan, so downstream filters and aggregations see only
    masked values. The stored data is never modified.
    """

    rows: DataFrame
    column_policies: Mapping[str, MaskingPolicy] = field(default_factory=dict)
    tag_policies: Mapping[str, MaskingPolicy] = field(default_factory=dict)
    tags: frozenset[tuple[str, str]] = frozenset()

    def with_policy(self, policy: MaskingPolicy, *columns: str) -> Self:
        """Assign a policy to columns of its type, overriding any tag-based policy."""
        for name in columns:
            if self.rows.schema[name].dataType != policy.data_type:
                raise TypeError(
                    f"{name} is not of type {policy.data_type.simpleString()}"
                )
        policies = {**self.column_policies, **dict.fromkeys(columns, policy)}
        return replace(self, column_policies=policies)

    def without_policy(self, *columns: str) -> Self:
        """Remove directly assigned policies from the given columns."""
        policies = {
            name: policy
            for name, policy in self.column_policies.items()
            if name not in columns
        }
        return replace(self, column_policies=policies)

    def with_tag_policy(self, tag: str, policy: MaskingPolicy) -> Self:
        """Bind a policy to a tag. It applies to tagged columns that match the policy's type."""
        return replace(self, tag_policies={**self.tag_policies, tag: policy})

    def with_tag(self, tag: str, *columns: str) -> Self:
        """Set a tag on columns."""
        return replace(self, tags=self.tags | {(tag, name.lower()) for name in columns})

    def with_tags_from(
        self, column_tags: DataFrame, object_name: str, tag: str
    ) -> Self:
        """Set a tag on the columns listed for it in ``column_tags``, ignoring the tag's value.

        Column matching is case-insensitive. At most one row per column of this table is collected.
        """
        column = lower("tagged_column")
        matching_tags = column_tags.filter(
            (col("object_name") == object_name)
            & (col("tag_name") == tag)
            & column.isin([name.lower() for name in self.rows.columns])
        )
        return self.with_tag(tag, *matching_tags.agg(collect_set(column)).first()[0])

    def policy_for(self, column: str) -> MaskingPolicy | None:
        """Return the effective policy for a column, if any."""
        matching_tag_policies = (
            policy
            for tag, policy in self.tag_policies.items()
            if (tag, column.lower()) in self.tags
            and policy.data_type == self.rows.schema[column].dataType
        )
        return self.column_policies.get(column) or next(matching_tag_policies, None)

    def read_as(self, role: str) -> DataFrame:
        """Return the table masked for one role. Masked columns are pruned from the scan."""
        return self.rows.withColumns(self._masks(lit(role)))

    def read_as_each(self, roles: Sequence[str]) -> DataFrame:
        """Return a masked copy of each row per ``viewer_role``, using a single scan."""
        rows_by_role = self.rows.select(
            explode(lit(list(roles))).alias("viewer_role"), "*"
        )
        return rows_by_role.withColumns(self._masks(col("viewer_role")))

    def _masks(self, role: Column) -> dict[str, Column]:
        return {
            name: policy.apply(col(quoted(name)), role)
            for name in self.rows.columns
            if (policy := self.policy_for(name))
        }
