"""Reports, report requests, storing pipelines and runnable jobs."""
