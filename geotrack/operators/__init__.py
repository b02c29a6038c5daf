"""DataFrame -> DataFrame building blocks of the recorder and its queries."""
