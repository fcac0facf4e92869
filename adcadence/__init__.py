"""Ad performance and user activity data products on Apache Spark."""
