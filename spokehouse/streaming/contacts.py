"""The latest contact details of each person, from a stream of JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, isnotnull, isnull

from spokehouse.operators.groups import first_per_key
from spokehouse.operators.rows import conform_to_schema
from spokehouse.reports.people import contact_fields
from spokehouse.schemas import BIGINT, STRING, TABLES, TIMESTAMP, struct
from spokehouse.sources.batches import BatchTable
from spokehouse.sources.json_records import with_document
from spokehouse.sources.merged import UpsertTable, id_partition
from spokehouse.streaming.job import StreamJob

# The raw JSON is stored as a tiebreaker for records with the same received_at.
_CONTACT_SCHEMA = struct(
    id=BIGINT,
    received_at=TIMESTAMP,
    email=STRING,
    city=STRING,
    street=STRING,
    phone_number=STRING,
    raw_json=STRING,
)


class LatestContacts(StreamJob):
    """Upserts records by ``id``. Malformed records and those without an ID go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", TABLES["people_json"], "batch"
        )
        self.table = UpsertTable(
            spark, f"{folder}/contacts", _CONTACT_SCHEMA, id_partition("id")
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        parsed_df = conform_to_schema(
            with_document(df).withColumns(contact_fields()), _CONTACT_SCHEMA
        ).persist()
        try:
            self.quarantine.append(batch_id, parsed_df.filter(isnull("id")))
            self.table.merge(
                batch_id,
                parsed_df.filter(isnotnull("id")),
                _get_latest_contacts,
                key="id",
            )
        finally:
            parsed_df.unpersist()

    def read(self) -> DataFrame:
        return self.table.read().drop("raw_json")


def _get_latest_contacts(contacts: DataFrame) -> DataFrame:
    return first_per_key(
        contacts, ["id"], [desc_nulls_last("received_at"), desc("raw_json")]
    )
