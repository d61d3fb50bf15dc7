"""The star schema model, its storage layer, and the jobs that build, append to and validate it."""
