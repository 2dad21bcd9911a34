"""Readers and writers: raw landing tables, the Kafka-layout message log,
economy lookups and the registry-framed Avro codec."""
