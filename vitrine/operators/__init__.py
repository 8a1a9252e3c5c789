"""DataFrame operators: staging, signals, creator, topic and brand marts, collection, quality checks."""
