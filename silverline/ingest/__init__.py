"""Landing: manifests of files to fetch, and a Spark job that fetches them on the executors."""
