"""Count, summarise and join large deliveries of text files with PySpark."""
