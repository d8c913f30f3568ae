-- uses: z_panel
SELECT ticker, year, x1, x2, x3, x4, x5, z_score, zone FROM z_panel
