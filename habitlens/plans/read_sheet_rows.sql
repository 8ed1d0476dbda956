SELECT row_id, cells[1] AS ts, cells[8] AS change_type FROM sheet_rows
