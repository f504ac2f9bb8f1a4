"""The daily job and its stages: Bronze, Silver, Gold and publishing. Each can run independently."""
