"""End-to-end jobs that read an export, analyse it and publish the results."""
