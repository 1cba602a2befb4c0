"""Lines of every script and shape.  The texts are made up for the tests."""

import pytest

from tenantwise.llm import lines

HINDI = "यह शहर नदी के किनारे बसा है और यहाँ के लोग सुबह जल्दी उठते हैं। " * 4
ARABIC = "ذهب الناس إلى السوق في الصباح الباكر، ثم عادوا إلى بيوتهم قبل الظهر؟ " * 4
URDU = "لوگ صبح سویرے بازار گئے اور دوپہر سے پہلے گھر واپس آ گئے۔ " * 5
THAI = "คนในเมืองนี้ ตื่นแต่เช้า แล้วไปตลาด " * 15
POEM = "The lamps burn low\nand no one speaks\nThe river turns below\na boat leaves late\nwith all its lights\nand does not return"
CHINESE_POEM = "小船夜里来\n灯火照长街\n行人不说话\n河水向东流\n明日又天晴"
BULLETS = "# Today\n• Buy some milk\n• Call the bank\n> He said no\n• Post both letters"


@pytest.mark.parametrize("text", [HINDI, ARABIC, URDU, THAI, POEM, CHINESE_POEM, BULLETS])
def test_prose_verse_and_lists_stay(text):
    assert lines.clean_text(text)[0] == text


@pytest.mark.parametrize("text", [
    "Home\nAbout us\nContact\nLatest news\nJobs\nHelp", "首页\n关于我们\n联系我们\n新闻\n帮助\n产品", "Главная\nО нас\nКонтакты\nНовости\nПомощь",
    "• Home • News • Sport • Help", "Alle Rechte vorbehalten", "word " * 60,
])
def test_menus_notices_and_runs_of_words_go(text):
    assert lines.clean_text(text)[0] == ""
