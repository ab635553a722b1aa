"""Kafka broker. Requires Spark's Kafka connector, and ``confluent_kafka`` to commit consumer-group offsets."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sources.broker import Broker, Subscription, offsets_to_commit
from weirhouse.sources.envelope import ENVELOPE_SCHEMA

try:
    import confluent_kafka
except ImportError:
    confluent_kafka = None

logger = logging.getLogger(__name__)

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# Offset commits are only used for lag monitoring, so an unresponsive broker must not block the next batch.
_COMMIT_TIMEOUTS = {
    "socket.timeout.ms": 2000,
    "socket.connection.setup.timeout.ms": 2000,
    "session.timeout.ms": 6000,
}


class KafkaBroker(Broker):
    """Connects to the subscription's bootstrap server, falling back to ``default_server``.

    If ``secrets`` is given, the subscription's username and password keys are looked up in it for SASL/PLAIN
    authentication over TLS; the server may also be a secret key. Otherwise, the connection is unauthenticated.
    """

    def __init__(
        self,
        spark: SparkSession,
        default_server: str | None = None,
        secrets: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._default_server = default_server
        self._secrets = secrets or {}
        self.keeps_offsets = confluent_kafka is not None
        if not self.keeps_offsets:
            logger.warning(
                "confluent_kafka is not installed, so no consumer-group offsets will be committed"
            )

    def read_options(self, subscription: Subscription) -> dict[str, str]:
        """Return the Spark Kafka source options for a subscription."""
        options = {
            **self._connector_options(subscription),
            **(
                {"subscribe": subscription.topic}
                if subscription.topic
                else {"subscribePattern": ".*"}
            ),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": subscription.max_offsets,
            "minPartitions": subscription.min_partitions,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def subscribe(self, subscription: Subscription) -> DataFrame:
        return self._spark.readStream.load(
            format="kafka", **self.read_options(subscription)
        ).select(ENVELOPE_SCHEMA.names)

    def publish(
        self, messages_df: DataFrame, connection: Subscription | None = None
    ) -> None:
        options = self._connector_options(connection or Subscription())
        messages_df.select("topic", "key", "value", "headers").write.save(
            format="kafka", mode="append", **options
        )

    def acknowledge(self, subscription: Subscription, ingested_df: DataFrame) -> None:
        """Commit each partition's end offset to its topic's consumer group for lag monitoring."""
        offsets_by_group = defaultdict(list)
        for group_id, topic, partition, next_offset in offsets_to_commit(
            ingested_df
        ).collect():
            offsets_by_group[group_id].append(
                confluent_kafka.TopicPartition(topic, partition, next_offset)
            )
        sasl_settings = {
            f"sasl.{field}": value for field, value in self._login(subscription).items()
        }
        for group_id, offsets in offsets_by_group.items():
            settings = (
                self._client_settings(subscription)
                | sasl_settings
                | {"group.id": group_id, "enable.auto.commit": "false"}
            )
            with closing(
                confluent_kafka.Consumer(settings | _COMMIT_TIMEOUTS)
            ) as consumer:
                consumer.commit(offsets=offsets, asynchronous=False)

    def _login(self, subscription: Subscription) -> dict[str, str]:
        if not (self._secrets and subscription.username_key):
            return {}
        secret_keys = {
            "username": subscription.username_key,
            "password": subscription.password_key,
        }
        if missing_keys := [
            str(key) for key in secret_keys.values() if key not in self._secrets
        ]:
            raise ValueError(f"No secret is named {', '.join(missing_keys)}")
        return {field: self._secrets[key] for field, key in secret_keys.items()}

    def _client_settings(self, subscription: Subscription) -> dict[str, str]:
        server = subscription.server or self._default_server
        if not server:
            raise ValueError(f"No server is set for topic {subscription.topic}")
        security_settings = (
            {"security.protocol": "SASL_SSL", "sasl.mechanism": "PLAIN"}
            if self._login(subscription)
            else {}
        )
        return {
            "bootstrap.servers": self._secrets.get(server, server),
            **security_settings,
        }

    def _connector_options(self, subscription: Subscription) -> dict[str, str]:
        settings = self._client_settings(subscription)
        if credentials := self._login(subscription):
            jaas_options = " ".join(
                f'{field}="{_escape_jaas_value(value)}"'
                for field, value in credentials.items()
            )
            settings["sasl.jaas.config"] = f"{_LOGIN_MODULE} required {jaas_options};"
        return {f"kafka.{name}": value for name, value in settings.items()}


def _escape_jaas_value(value: str) -> str:
    return value.replace("\\", "\\\\").replace('"', '\\"')
