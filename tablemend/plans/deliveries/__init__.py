"""Jobs for CSV deliveries, where each folder is a small, independent dataset."""
