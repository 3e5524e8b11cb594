"""Persist masking policies, tags and their bindings so that they apply across sessions."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, isnotnull, isnull, lit
from pyspark.sql.types import DataType

from spokehouse.operators.groups import first_per_key
from spokehouse.operators.masking import MaskedTable, MaskingPolicy
from spokehouse.schemas import STRING, struct
from spokehouse.sources.batches import BatchTable

_POLICY = "POLICY"
_TAG_POLICY = "TAG_POLICY"
_COLUMN_POLICY = "COLUMN_POLICY"
_COLUMN_TAG = "TAG"

# ``name`` is the policy or tag name. A null ``value`` is a tombstone for an earlier setting.
_KEY_SCHEMA = struct(kind=STRING, table_name=STRING, column_name=STRING, name=STRING)
_BINDING_SCHEMA = struct(_KEY_SCHEMA, value=STRING)


class MaskBindings:
    """A change log of masking settings stored at ``path``; the latest change per key applies.

    Column names are case-insensitive. Earlier rows are retained as an audit trail of access rules.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.changes = BatchTable(spark, path, _BINDING_SCHEMA, "change_no")

    def define_policy(self, name: str, policy: MaskingPolicy) -> None:
        """Create or replace a policy. Existing bindings to its name use the new definition."""
        definition = [
            policy.clear_roles,
            policy.data_type.simpleString(),
            policy.replacement,
        ]
        self._record(_POLICY, json.dumps(definition, default=str), name)

    def set_policy(
        self, table_name: str, policy_name: str | None, *columns: str
    ) -> None:
        """Set the masking policy on columns, or unset it if ``policy_name`` is None."""
        self._record(_COLUMN_POLICY, policy_name, None, table_name, columns)

    def bind_tag(self, tag: str, policy_name: str | None) -> None:
        """Bind a policy to a tag, masking tagged columns of its data type. Pass None to unbind."""
        self._record(_TAG_POLICY, policy_name, tag)

    def set_tag(
        self, table_name: str, tag: str, value: str | None, *columns: str
    ) -> None:
        """Set a tag value on columns, or remove the tag if ``value`` is None."""
        self._record(_COLUMN_TAG, value, tag, table_name, columns)

    def current(self) -> DataFrame:
        """Return the active masking settings."""
        latest = first_per_key(
            self.changes.read(), _KEY_SCHEMA.names, [desc("change_no")]
        )
        return latest.filter(isnotnull("value"))

    def applied_to(self, masked_table: MaskedTable, table_name: str) -> MaskedTable:
        """Apply a table's stored masks, collecting only its own settings and the global ones.

        An undefined policy, or one incompatible with its column, raises to avoid exposing data.
        """
        applies_to_table = isnull("table_name") | (col("table_name") == table_name)
        settings = sorted(
            self.current().filter(applies_to_table).collect(),
            key=lambda row: row.change_no,
        )
        definitions = {row.name: row.value for row in settings if row.kind == _POLICY}
        columns_by_lower_name = {
            name.lower(): name for name in masked_table.rows.columns
        }

        def resolve_policy(name: str) -> MaskingPolicy:
            if name not in definitions:
                raise LookupError(f"the masking policy {name} is not defined")
            clear_roles, data_type, replacement = json.loads(definitions[name])
            return MaskingPolicy(
                tuple(clear_roles), DataType.fromDDL(data_type), replacement
            )

        for row in settings:
            if row.kind == _TAG_POLICY:
                masked_table = masked_table.with_tag_policy(
                    row.name, resolve_policy(row.value)
                )
            elif row.kind == _COLUMN_TAG:
                masked_table = masked_table.with_tag(row.name, row.column_name)
            elif (
                row.kind == _COLUMN_POLICY and row.column_name in columns_by_lower_name
            ):
                masked_table = masked_table.with_policy(
                    resolve_policy(row.value), columns_by_lower_name[row.column_name]
                )
        return masked_table

    def _record(
        self,
        kind: str,
        value: str | None,
        name: str | None,
        table_name: str | None = None,
        columns: Iterable[str | None] = (None,),
    ) -> None:
        column_name = explode(lit([column and column.lower() for column in columns]))
        changes = self.changes.spark.range(1, numPartitions=1).select(
            lit(kind), lit(table_name), column_name, lit(name), lit(value)
        )
        self.changes.append(
            self.changes.last() + 1, changes.toDF(*_BINDING_SCHEMA.names)
        )
