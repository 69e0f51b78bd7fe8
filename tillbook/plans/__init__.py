"""End-to-end jobs that read, transform and write data, and can be restarted after an interruption."""
