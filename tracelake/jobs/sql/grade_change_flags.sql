-- Cell-to-module grade move of every stored panel.
SELECT tft_chip_id_rrn, cell_final_grade, module_final_grade,
  CASE WHEN cell_final_grade IS NULL OR module_final_grade IS NULL THEN NULL
       WHEN instr('ZP', left(cell_final_grade, 1)) > 0 AND instr('NVUS', left(module_final_grade, 1)) > 0 THEN 'DOWN'
       WHEN instr('NVUS', left(cell_final_grade, 1)) > 0 AND instr('ZP', left(module_final_grade, 1)) > 0 THEN 'UP'
       ELSE 'NONE' END AS flag
FROM panel_master
