"""Read, write and repair the tabs of exported workbooks, stored as a single table of cells."""
