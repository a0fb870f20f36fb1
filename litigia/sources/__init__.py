"""Readers and writers: raw tables, stored layers, workbooks and record exports."""
