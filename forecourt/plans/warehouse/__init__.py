"""Build the warehouse from the lake and audit the rows dropped by the build."""
