"""I/O for input tables, the Kafka topic, landing directories, warehouse tables and the catalog."""
