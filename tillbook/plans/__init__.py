"""The daily job and its steps. Each step can run independently under any scheduler."""
