"""Spark session config overrides that tests apply temporarily."""

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
